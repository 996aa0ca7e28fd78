WITH fields AS (
    SELECT review_id, unnest(['summary', 'text']) AS field, unnest([summary, review_text]) AS raw FROM reviews
),
lists AS (
    SELECT review_id, field, flatten([
        ${cut_contraction}
        FOR run IN raw.lower().regexp_replace('<[^>]*>', '', 'g').regexp_extract_all('[\pL\pN_]+(?:[-''][\pL\pN_]+)*')
    ]) AS tokens
    FROM fields
),
kept AS (
    FROM (SELECT review_id, field, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM lists)
    WHERE length(token) >= 3
        AND NOT regexp_full_match(token, '\pN+')
        AND token NOT IN (${stop_words} EXCEPT SELECT entry FROM lexicon WHERE kind = 'keep')
)
SELECT
    review_id,
    coalesce(list(token ORDER BY pos) FILTER (field = 'summary'), []) AS summary_tokens,
    coalesce(list(token ORDER BY pos) FILTER (field = 'text'), []) AS text_tokens
FROM reviews LEFT JOIN kept USING (review_id)
GROUP BY review_id
