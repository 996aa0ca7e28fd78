WITH lists AS (
    SELECT
        message_id,
        category,
        body.lower().regexp_replace('<[^>]*>', '', 'g').regexp_extract_all('[\pL_\p{Nl}\p{No}]+') AS words
    FROM ${message_bodies}
),
tokens AS (
    FROM (SELECT message_id, category, unnest(words) AS token, generate_subscripts(words, 1) AS pos FROM lists)
    WHERE length(token) >= 3 AND NOT regexp_full_match(token, '\pN+') AND token NOT IN ${stop_words}
)
SELECT message_id, category, pos, lemma FROM tokens JOIN ${token_lemmas} USING (token)
