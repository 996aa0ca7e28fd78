WITH found AS (
    SELECT review_id, unnest(list_distinct(regexp_extract_all(lower(raw), '[\pL\pN_]{2,}'))) AS entry
    FROM (SELECT review_id, unnest([summary, review_text]) AS raw FROM reviews)
),
weighted AS (
    SELECT review_id, weight FROM found JOIN lexicon USING (entry) WHERE kind = 'polarity' AND isfinite(weight)
)
SELECT
    review_id,
    round(coalesce(sum(weight), 0), 6) + 0 AS margin,
    1 / (1 + exp(-margin)) AS score,
    (margin > 0)::INT AS predicted
FROM reviews LEFT JOIN weighted USING (review_id)
GROUP BY review_id
