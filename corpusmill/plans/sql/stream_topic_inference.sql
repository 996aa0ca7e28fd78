WITH mixtures AS (
    SELECT
        line_no,
        n_tokens,
        list(proportion ORDER BY topic) AS proportions,
        first(topic ORDER BY round(proportion, 9) DESC, topic) FILTER (n_tokens > 0) AS main_topic
    FROM ${infer_topics}
    GROUP BY ALL
)
SELECT
    line_no,
    coalesce(n_tokens, 0) AS n_tokens,
    coalesce(proportions, []) AS proportions,
    main_topic,
    name AS topic_name
FROM plots LEFT JOIN mixtures USING (line_no) LEFT JOIN ${topic_term_lists} ON main_topic = topic
