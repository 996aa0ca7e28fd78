SELECT topic, term, term_id, share / sum(share) OVER (PARTITION BY topic) AS probability
FROM (SELECT *, exp(weight - max(weight) OVER (PARTITION BY topic)) AS share FROM ${finite_topic_weights})
JOIN (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id FROM topic_weights) USING (term)
