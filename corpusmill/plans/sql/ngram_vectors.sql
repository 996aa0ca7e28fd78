WITH windows AS (
    SELECT line_no, lemma AS a, lead(lemma) OVER in_order AS b, lead(lemma, 2) OVER in_order AS c
    FROM ${plot_lemmas}
    WHERE length(lemma) > 1 AND lemma NOT IN ${stop_words}
    WINDOW in_order AS (PARTITION BY line_no ORDER BY pos)
),
counts AS (
    SELECT line_no, ngram, count(*) AS occurrences
    FROM (SELECT line_no, unnest([a, a || ' ' || b, a || ' ' || b || ' ' || c]) AS ngram FROM windows)
    WHERE ngram IS NOT NULL
    GROUP BY ALL
),
chosen AS (
    SELECT ngram
    FROM counts
    GROUP BY ngram
    HAVING count(*) * 10 <= 8 * (SELECT count(*) FROM plots)
    ORDER BY sum(occurrences) DESC, ngram
    LIMIT 10000
)
SELECT line_no, ngram, (dense_rank() OVER (ORDER BY ngram) - 1)::INT AS term_id, occurrences
FROM counts JOIN chosen USING (ngram)
