SELECT
    doc_id,
    coalesce(len(entities), 0) AS n_entities,
    unnest(events) AS event,
    (generate_subscripts(events, 1) - 1)::INT AS event_index
FROM (SELECT DISTINCT ON (doc_id) * FROM event_annotations)
