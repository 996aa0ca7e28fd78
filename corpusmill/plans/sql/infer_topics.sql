WITH RECURSIVE model AS ${topic_word_softmax},
counts AS (
    SELECT line_no, word AS term, count(*) AS n
    FROM ${plot_terms}
    WHERE word IN (SELECT term FROM model WHERE probability > 0)
    GROUP BY ALL
),
likelihoods AS MATERIALIZED (FROM counts JOIN model USING (term)),
start AS (
    SELECT line_no, n_tokens, unnest(topics) AS topic, 1 / len(topics) AS proportion
    FROM (
        SELECT line_no, coalesce(sum(n), 0)::BIGINT AS n_tokens, (SELECT list(DISTINCT topic) FROM model) AS topics
        FROM plots LEFT JOIN counts USING (line_no)
        GROUP BY line_no
    )
),
steps AS (
    SELECT 0 AS step, * FROM start
    UNION ALL
    SELECT step + 1, line_no, n_tokens, topic, sum(share) / n_tokens
    FROM (
        SELECT *, proportion * probability AS joint, n * joint / sum(joint) OVER (PARTITION BY line_no, term) AS share
        FROM steps JOIN likelihoods USING (line_no, topic)
        WHERE step < 20
    )
    GROUP BY step, line_no, n_tokens, topic
)
SELECT
    line_no,
    topic,
    start.n_tokens,
    coalesce(finish.proportion, if(start.n_tokens = 0, start.proportion, 0)) AS proportion
FROM start LEFT JOIN (FROM steps WHERE step = 20) AS finish USING (line_no, topic)
