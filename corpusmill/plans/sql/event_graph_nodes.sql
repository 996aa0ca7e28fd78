WITH described (doc_id, node_id, kind, tag, label, size, confidence) AS (
    SELECT doc_id, 'tr' || event_index, 'trigger', type, type, score * 10, group_score
    FROM ${event_triggers}
    WHERE trigger_index = 0
    UNION ALL
    SELECT doc_id, 'en' || entity_index, 'entity', type, text, score * 10, group_score FROM ${canonical_mention}
)
SELECT doc_id, node_id, kind, tag, label, size
FROM (SELECT DISTINCT doc_id, unnest([src, dst]) AS node_id FROM ${event_graph_edges})
LEFT JOIN (FROM described WHERE confidence > 0.5 AND NOT isnan(confidence)) USING (doc_id, node_id)
