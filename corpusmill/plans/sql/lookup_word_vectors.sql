SELECT word, occurrences, v.vector IS NOT NULL AS known, coalesce(v.vector, [0::FLOAT FOR i IN range(50)]) AS vector
FROM (SELECT word, count(*) AS occurrences FROM ${plot_terms} GROUP BY word)
LEFT JOIN ${complete_vectors} AS v USING (word)
