-- The events, with one row per argument, in the enclosing statement's "spans" relation.
WITH found AS (
    SELECT
        id,
        sentence,
        type AS event_type,
        (row_number() OVER (PARTITION BY id ORDER BY min(begin_offset)) - 1)::INT AS event_index,
        arg_min(mention, begin_offset) AS trigger_text,
        min(begin_offset) AS trigger_offset,
        list_sort(list(DISTINCT mention)) AS triggers
    FROM spans
    WHERE kind = 'trigger'
    GROUP BY id, sentence, type
),
parties AS (
    SELECT id, sentence, entity_index, type, canonical, min(begin_offset) AS first_offset
    FROM spans
    WHERE kind = 'name' AND type IN ('DATE', 'MONETARY_VALUE', 'LOCATION', 'PERSON', 'ORGANIZATION')
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN type = 'DATE' THEN 'DATE'
        WHEN type = 'MONETARY_VALUE' THEN 'AMOUNT'
        WHEN type = 'LOCATION' THEN 'PLACE'
        WHEN first_offset < trigger_offset THEN 'ACTOR'
        WHEN first_offset >= trigger_offset THEN 'TARGET'
    END AS role
FROM found LEFT JOIN parties USING (id, sentence)
