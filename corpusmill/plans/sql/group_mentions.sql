WITH texts AS (SELECT release_id AS id, text FROM press_releases)
SELECT
    id AS release_id,
    entity_index,
    (row_number() OVER (entity ORDER BY begin_offset) - 1)::INT AS mention_index,
    begin_offset,
    mention,
    type,
    canonical,
    CASE WHEN is_full THEN 1 WHEN bool_or(is_full) OVER entity THEN (1 + weight) / 2 ELSE weight END AS group_score
FROM (
    SELECT *, lower(mention) = lower(canonical) AS is_full, least(greatest(score, 0.01), 1) AS weight
    FROM ${text_spans}
    WHERE kind = 'name'
)
WINDOW entity AS (PARTITION BY id, entity_index)
