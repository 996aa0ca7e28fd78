WITH sizes AS (
    SELECT
        category,
        count(*) AS n_messages,
        sum(octet_length(content))::BIGINT AS n_bytes,
        count(*) FILTER (regexp_full_match(body, '[' || ${white_space} || ']*')) AS n_blank
    FROM messages JOIN ${message_bodies} USING (message_id, category)
    GROUP BY category
),
counts AS (SELECT category, lemma, count(*) AS n FROM ${message_lemmas} GROUP BY ALL)
SELECT
    sizes.*,
    coalesce(sum(n), 0)::BIGINT AS n_words,
    count(lemma) AS n_distinct_words,
    coalesce(list(lemma ORDER BY n DESC, lemma) FILTER (n > 0), [])[:10] AS top_words
FROM sizes LEFT JOIN counts USING (category)
GROUP BY ALL
