WITH top AS (
    SELECT topic, term AS word, 1 / count(*) OVER (PARTITION BY term) AS exclusivity
    FROM ${finite_topic_weights}
    WHERE rank <= 20
),
known AS (FROM top JOIN ${complete_vectors} USING (word) WHERE norm > 0),
pairs AS (
    SELECT a.topic, avg(list_cosine_similarity(a.vector::DOUBLE[], b.vector::DOUBLE[])) AS coherence
    FROM known AS a JOIN known AS b ON a.topic = b.topic AND a.word < b.word
    GROUP BY a.topic
),
topics AS (
    SELECT topic, avg(top.exclusivity) AS uniqueness, count(vector)::INT AS n_known
    FROM top LEFT JOIN known USING (topic, word)
    GROUP BY topic
)
SELECT *, avg(uniqueness) OVER () AS model_uniqueness, avg(coherence) OVER () AS model_coherence
FROM topics LEFT JOIN pairs USING (topic)
