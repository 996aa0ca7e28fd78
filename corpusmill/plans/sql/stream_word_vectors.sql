WITH found AS (SELECT line_no, word, vector FROM ${plot_terms} LEFT JOIN ${complete_vectors} USING (word)),
sums AS (
    SELECT line_no, list(x ORDER BY i) AS total
    FROM (
        SELECT line_no, i, sum(x::DOUBLE) AS x
        FROM (SELECT line_no, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM found)
        GROUP BY ALL
    )
    GROUP BY line_no
),
counts AS (
    SELECT line_no, count(word) AS n_words, count(vector) AS n_known
    FROM plots LEFT JOIN found USING (line_no)
    GROUP BY line_no
)
SELECT counts.*, coalesce([x / n_words FOR x IN total], [0::DOUBLE FOR i IN range(50)]) AS vector
FROM counts LEFT JOIN sums USING (line_no)
