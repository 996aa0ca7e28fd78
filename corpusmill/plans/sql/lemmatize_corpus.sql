WITH tokens AS (
    SELECT line_id, unnest(found) AS token, generate_subscripts(found, 1) AS pos
    FROM (SELECT line_id, regexp_extract_all(text, '[^' || ${white_space} || ']+') AS found FROM corpus_lines)
)
SELECT
    line_id,
    coalesce(string_agg(lemma, ' ' ORDER BY pos), '') AS lemmas,
    (count(*) FILTER (lemma <> token))::INT AS n_changed
FROM corpus_lines LEFT JOIN (tokens JOIN ${token_lemmas} USING (token)) USING (line_id)
GROUP BY line_id
