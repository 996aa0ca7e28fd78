SELECT *, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term) AS rank
FROM (SELECT term, unnest(weights) AS weight, (generate_subscripts(weights, 1) - 1)::INT AS topic FROM topic_weights)
WHERE isfinite(weight)
