SELECT
    doc_id, event_index, argument_index, trigger_index, entity_index, role, a.score AS score_argument,
    begin_offset AS begin_offset_event, end_offset AS end_offset_event, text AS text_event, type AS type_event,
    t.score AS score_event, group_score AS group_score_event
FROM ${event_arguments} AS a JOIN ${event_triggers} AS t USING (doc_id, event_index)
