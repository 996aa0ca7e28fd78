WITH counts AS (SELECT message_id AS id, lemma AS term, count(*) AS n FROM ${message_lemmas} GROUP BY ALL),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id
    FROM (SELECT term FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 2000)
)
SELECT id AS message_id, term, term_id, n::FLOAT AS term_count, ${split_of_id} AS split
FROM counts JOIN vocabulary USING (term)
QUALIFY sum(n) OVER (PARTITION BY id) > 25
