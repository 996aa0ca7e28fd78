WITH chosen AS (
    SELECT term, count(*) AS term_count, count(DISTINCT doc_id) AS doc_count
    FROM ${document_terms}
    GROUP BY term
    HAVING doc_count >= 2 AND doc_count * 100 <= 95 * (SELECT count(*) FROM documents)
    ORDER BY term_count DESC, term
    LIMIT 2000
)
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INT AS term_id,
    term_count,
    doc_count,
    ln(((SELECT count(*) FROM documents) + 1) / (doc_count + 1)) + 1 AS idf
FROM chosen
