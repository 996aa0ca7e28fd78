WITH texts AS (SELECT release_id AS id, text FROM press_releases),
spans AS ${text_spans}
SELECT
    id AS release_id, event_index, coalesce(entity_index, -1) AS entity_index, event_type, trigger_text,
    trigger_offset, canonical, role
FROM ${span_events}
