WITH triggers AS ${event_triggers},
summaries AS (
    SELECT
        doc_id,
        event_index,
        first(type ORDER BY n_of_type DESC, trigger_index) AS event_type,
        list_sort(list_distinct(list(text))) AS triggers
    FROM (SELECT *, count(type) OVER (PARTITION BY doc_id, event_index, type) AS n_of_type FROM triggers)
    GROUP BY ALL
),
roles AS (
    SELECT doc_id, event_index, role, list_sort(list_distinct(list(text))) AS mentions
    FROM ${event_arguments} JOIN ${flatten_mentions} USING (doc_id, entity_index)
    WHERE role IS NOT NULL
    GROUP BY ALL
)
SELECT doc_id, event_index, role, event_type, triggers, mentions FROM summaries JOIN roles USING (doc_id, event_index)
