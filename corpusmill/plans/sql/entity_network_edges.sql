WITH parties AS (
    SELECT DISTINCT doc_id, event_index, lower(text) AS name
    FROM ${last_confident_arguments} JOIN ${canonical_mention} USING (doc_id, entity_index)
    WHERE type = 'ORGANIZATION' AND group_score > 0.5 AND NOT isnan(group_score)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS n_events, count(DISTINCT doc_id) AS n_documents
FROM parties AS a JOIN parties AS b USING (doc_id, event_index)
WHERE a.name < b.name
GROUP BY ALL
