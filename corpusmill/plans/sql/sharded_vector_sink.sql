WITH vectors AS (
    SELECT
        message_id,
        split,
        row_number() OVER (PARTITION BY split ORDER BY message_id) - 1 AS place,
        count(*) OVER (PARTITION BY split) // 8 AS size,
        list(term_id ORDER BY term_id) AS term_ids,
        list(term_count ORDER BY term_id) AS term_counts
    FROM ${topic_corpus_job}
    GROUP BY message_id, split
)
SELECT
    message_id,
    split,
    CASE WHEN split <> 'train' THEN 0 WHEN size = 0 THEN 7 ELSE least(place // size, 7) END::INT AS shard,
    term_ids,
    term_counts
FROM vectors
