SELECT doc_id, event_index, trigger_index, span.*
FROM (
    SELECT *, unnest(event.triggers) AS span, (generate_subscripts(event.triggers, 1) - 1)::INT AS trigger_index
    FROM ${delivered_events}
)
