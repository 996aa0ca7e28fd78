SELECT
    doc_id,
    event_index,
    argument_index,
    argument.*,
    coalesce(argument.entity_index BETWEEN 0 AND n_entities - 1, false) AS in_range
FROM (
    SELECT *, unnest(event.arguments) AS argument, (generate_subscripts(event.arguments, 1) - 1)::INT AS argument_index
    FROM ${delivered_events}
)
