WITH used AS (
    SELECT round(cosine, 9) AS x, human_score AS y
    FROM ${word_pair_cosine}
    WHERE cosine IS NOT NULL AND NOT isnan(human_score)
),
ranked AS (
    SELECT
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
    FROM used
)
SELECT
    (SELECT count(*) FROM word_pairs) AS n_pairs,
    count(*) AS n_used,
    nullif(corr(x_rank, y_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked
