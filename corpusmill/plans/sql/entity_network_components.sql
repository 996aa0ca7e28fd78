WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS neighbour FROM ${entity_network_edges}
),
reached (name, origin) AS (
    SELECT name, name FROM links GROUP BY name HAVING name < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (name) WHERE origin < neighbour
)
SELECT name, component, count(*) OVER (PARTITION BY component) AS component_size, degree
FROM (SELECT name, min(origin) AS component FROM reached GROUP BY name)
JOIN (SELECT name, count(*) AS degree FROM links GROUP BY name) USING (name)
