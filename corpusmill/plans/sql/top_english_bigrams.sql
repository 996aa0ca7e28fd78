WITH bigrams AS (
    SELECT term || ' ' || lead(term) OVER (PARTITION BY doc_id ORDER BY pos) AS bigram
    FROM ${document_terms}
    WHERE lang = 'en' AND term NOT IN ${stop_words}
)
SELECT row_number() OVER (ORDER BY count(*) DESC, bigram)::INT AS rank, bigram, count(*) AS occurrences
FROM bigrams
WHERE bigram IS NOT NULL
GROUP BY bigram
QUALIFY rank <= 20
