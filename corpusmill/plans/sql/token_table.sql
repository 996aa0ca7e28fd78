WITH lists AS (
    SELECT doc_id, 'whitespace' AS mode, regexp_extract_all(text, '[^' || ${white_space} || ']+') AS tokens
    FROM documents
    UNION ALL
    SELECT doc_id, 'vectorizer', regexp_extract_all(lower(text), '[\pL\pN_]{2,}') FROM documents
    UNION ALL
    SELECT doc_id, 'word', flatten([
        ${cut_contraction}
        FOR run IN regexp_extract_all(lower(text), '[\pL\pN_]+(?:[-''][\pL\pN_]+)*|[^' || ${white_space} || ']')
    ])
    FROM documents
)
SELECT doc_id, mode, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token FROM lists
