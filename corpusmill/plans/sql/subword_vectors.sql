WITH known AS ${complete_vectors},
wanted AS (SELECT DISTINCT word FROM ${plot_terms} ANTI JOIN known USING (word)),
grams AS (
    SELECT DISTINCT word, unnest([substr('<' || word || '>', i, n) FOR i IN range(1, length(word) + 4 - n)]) AS gram
    FROM (SELECT word, unnest([3, 4, 5, 6]) AS n FROM (SELECT word FROM known UNION ALL FROM wanted))
),
gram_means AS (
    SELECT gram, i, avg(x::DOUBLE) AS x
    FROM (
        SELECT gram, unnest(vector) AS x, generate_subscripts(vector, 1) AS i
        FROM grams JOIN known USING (word)
        WHERE gram IN (SELECT gram FROM grams JOIN wanted USING (word))
    )
    GROUP BY ALL
),
estimates AS (
    SELECT word, any_value(n) AS n, list(x ORDER BY i) AS mean
    FROM (
        SELECT word, i, count(*) AS n, avg(x) AS x
        FROM wanted JOIN grams USING (word) JOIN gram_means USING (gram)
        GROUP BY ALL
    )
    GROUP BY word
)
SELECT word, n_grams, coalesce(n, 0)::INT AS n_known_grams, coalesce(mean, [0::DOUBLE FOR i IN range(50)]) AS vector
FROM (SELECT word, count(*)::INT AS n_grams FROM wanted JOIN grams USING (word) GROUP BY word)
LEFT JOIN estimates USING (word)
