WITH edges (doc_id, src, dst, kind, label, confidence) AS (
    SELECT
        doc_id, 'event:' || event_index, format('trigger:{}:{}', event_index, trigger_index), 'trigger', text,
        group_score
    FROM ${event_triggers}
    UNION ALL
    SELECT
        doc_id, 'entity_group:' || entity_index, format('entity:{}:{}', entity_index, mention_index), 'mention', text,
        group_score
    FROM ${flatten_mentions}
    UNION ALL
    SELECT doc_id, 'event:' || event_index, 'entity_group:' || entity_index, 'argument', role, score
    FROM ${last_confident_arguments}
    WHERE in_range
)
SELECT * FROM edges WHERE confidence > 0.5 AND NOT isnan(confidence)
