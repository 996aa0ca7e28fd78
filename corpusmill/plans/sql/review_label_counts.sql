SELECT
    CASE is_positive WHEN 0 THEN 1 WHEN 1 THEN 0 ELSE is_positive END AS label,
    count(*) AS n_reviews,
    count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY n_reviews DESC, label)::INT AS rank
FROM reviews
WHERE is_positive IS NOT NULL
GROUP BY is_positive
