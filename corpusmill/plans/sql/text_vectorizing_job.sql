WITH counts AS (
    SELECT
        doc_id,
        term,
        dense_rank() OVER (ORDER BY term) - 1 AS term_id,
        count(*) AS term_count,
        ln(((SELECT count(*) FROM documents) + 1) / (count(*) OVER (PARTITION BY term) + 1)) + 1 AS idf
    FROM ${document_terms}
    GROUP BY doc_id, term
)
SELECT
    doc_id,
    term,
    term_id,
    1 AS present,
    term_count,
    term_count / sqrt(sum(term_count ** 2) OVER (PARTITION BY doc_id)) AS tf,
    idf,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc_id)) AS tfidf
FROM counts
