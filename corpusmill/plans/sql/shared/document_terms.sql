SELECT doc_id, lang, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos
FROM (SELECT doc_id, lang, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS terms FROM documents)
