WITH lists AS (
    SELECT
        line_no,
        plot.regexp_replace('http[^' || ${white_space} || ']+', '', 'g').regexp_extract_all('[A-Za-z]+') AS words
    FROM plots
),
tokens AS (
    FROM (SELECT line_no, lower(unnest(words)) AS token, generate_subscripts(words, 1) AS pos FROM lists)
    WHERE token <> 'br' AND token NOT IN ${stop_words}
)
SELECT line_no, pos, lemma FROM tokens JOIN ${token_lemmas} USING (token)
