SELECT
    movie_id,
    avg(listed) FILTER (topic = 0) AS topic_0,
    avg(listed) FILTER (topic = 1) AS topic_1,
    avg(listed) FILTER (topic = 2) AS topic_2,
    avg(listed) FILTER (topic = 3) AS topic_3,
    avg(listed) FILTER (topic = 4) AS topic_4,
    avg(listed) FILTER (topic = 5) AS topic_5,
    avg(listed) FILTER (topic = 6) AS topic_6,
    avg(listed) FILTER (topic = 7) AS topic_7,
    avg(listed) FILTER (topic = 8) AS topic_8,
    avg(listed) FILTER (topic = 9) AS topic_9,
    avg(listed) FILTER (topic = 10) AS topic_10,
    avg(listed) FILTER (topic = 11) AS topic_11,
    avg(listed) FILTER (topic = 12) AS topic_12,
    avg(listed) FILTER (topic = 13) AS topic_13,
    avg(listed) FILTER (topic = 14) AS topic_14,
    avg(listed) FILTER (topic = 15) AS topic_15,
    avg(listed) FILTER (topic = 16) AS topic_16,
    avg(listed) FILTER (topic = 17) AS topic_17,
    avg(listed) FILTER (topic = 18) AS topic_18,
    avg(listed) FILTER (topic = 19) AS topic_19
FROM plots
LEFT JOIN (SELECT line_no, topic, proportion AS listed FROM ${infer_topics} WHERE proportion > 0.1) USING (line_no)
WHERE movie_id IS NOT NULL
GROUP BY movie_id
