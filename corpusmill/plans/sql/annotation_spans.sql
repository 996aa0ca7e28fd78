WITH spans (doc_id, kind, group_index, item_index, begin_offset, end_offset, label) AS (
    SELECT doc_id, 'mention', entity_index, mention_index, begin_offset, end_offset, type FROM ${flatten_mentions}
    UNION ALL
    SELECT doc_id, 'trigger', event_index, trigger_index, begin_offset, end_offset, type FROM ${event_triggers}
)
SELECT doc_id, (row_number() OVER in_order - 1)::INT AS span_index, kind, begin_offset, end_offset, label
FROM spans
WINDOW in_order AS (PARTITION BY doc_id ORDER BY begin_offset NULLS LAST, kind, group_index, item_index)
