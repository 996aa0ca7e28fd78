WITH items (doc_id, kind, group_index, item_index, label, text, entity_index, confidence) AS (
    SELECT doc_id, 'trigger', event_index, trigger_index, type, text, NULL::INT, group_score FROM ${event_triggers}
    UNION ALL
    SELECT doc_id, 'mention', entity_index, mention_index, type, text, NULL, group_score FROM ${flatten_mentions}
    UNION ALL
    SELECT doc_id, 'argument', event_index, argument_index, role, NULL, entity_index, score FROM ${event_arguments}
)
SELECT * FROM items WHERE confidence > 0.5 AND NOT isnan(confidence)
