WITH windows AS (
    SELECT list(lemma) OVER (PARTITION BY line_no ORDER BY pos ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM ${plot_lemmas}
    WHERE length(lemma) > 1
),
counts AS (
    SELECT size::INT AS size, array_to_string(ahead[:size], ' ') AS ngram, count(*) AS occurrences
    FROM (SELECT ahead, generate_subscripts(ahead, 1) AS size FROM windows)
    GROUP BY ALL
)
SELECT size, row_number() OVER (PARTITION BY size ORDER BY occurrences DESC, ngram)::INT AS rank, ngram, occurrences
FROM counts
QUALIFY rank <= 20
