SELECT
    topic,
    coalesce(any_value(base), 'topic ' || topic) AS name,
    list(term ORDER BY rank) AS terms,
    list(top.weight ORDER BY rank) AS weights
FROM ${finite_topic_weights} AS top
LEFT JOIN (FROM lexicon WHERE kind = 'topic') ON entry = topic::VARCHAR
WHERE rank <= 10
GROUP BY topic
