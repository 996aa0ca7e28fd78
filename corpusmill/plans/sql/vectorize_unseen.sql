WITH fitting AS (SELECT id FROM (SELECT doc_id AS id FROM documents) WHERE ${split_of_id} = 'train'),
counts AS (SELECT doc_id, term, count(*) AS term_count FROM ${document_terms} GROUP BY ALL),
vocabulary AS (
    SELECT
        term,
        row_number() OVER (ORDER BY term) - 1 AS term_id,
        ln(((SELECT count(*) FROM fitting) + 1) / (count(*) + 1)) + 1 AS idf
    FROM counts
    WHERE doc_id IN (FROM fitting)
    GROUP BY term
)
SELECT
    doc_id,
    term,
    term_id,
    1 AS present,
    term_count,
    term_count / sqrt(sum(term_count ** 2) OVER (PARTITION BY doc_id)) AS tf,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc_id)) AS tfidf
FROM counts JOIN vocabulary USING (term)
WHERE doc_id NOT IN (FROM fitting)
