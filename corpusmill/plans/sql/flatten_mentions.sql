WITH listed AS (
    SELECT doc_id, unnest(entities) AS entity, (generate_subscripts(entities, 1) - 1)::INT AS entity_index
    FROM (SELECT DISTINCT ON (doc_id) * FROM event_annotations)
)
SELECT doc_id, entity_index, mention_index, span.*
FROM (
    SELECT *, unnest(entity.mentions) AS span, (generate_subscripts(entity.mentions, 1) - 1)::INT AS mention_index
    FROM listed
)
