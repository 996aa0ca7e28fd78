SELECT
    doc_id, event_index, argument_index, trigger_index, mention_index,
    e.* EXCLUDE (doc_id, event_index, argument_index, trigger_index),
    begin_offset AS begin_offset_entity, end_offset AS end_offset_entity, text AS text_entity, type AS type_entity,
    score AS score_entity, group_score AS group_score_entity
FROM ${flatten_events} AS e JOIN ${flatten_mentions} USING (doc_id, entity_index)
