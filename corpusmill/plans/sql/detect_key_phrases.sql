WITH texts AS ${plot_export_csv},
pieces AS (
    SELECT line_no, piece, sum(length(piece)) OVER (PARTITION BY line_no ORDER BY pos)::INT AS piece_end
    FROM (
        SELECT line_no, unnest(found) AS piece, generate_subscripts(found, 1) AS pos
        FROM (SELECT line_no, regexp_extract_all(text, '[\pL\pN]+(?:[-''][\pL\pN]+)*|.') AS found FROM texts)
    )
),
words AS (
    SELECT *, count(*) FILTER (NOT is_content) OVER (PARTITION BY line_no ORDER BY piece_end) AS phrase_no
    FROM (
        SELECT *, regexp_matches(piece, '[\pL\pN]') AND piece NOT IN ${stop_words} AS is_content
        FROM pieces
        WHERE piece <> ' '
    )
    QUALIFY is_content
),
phrases AS (
    SELECT
        line_no,
        min(piece_end - length(piece))::INT AS begin_offset,
        max(piece_end) AS end_offset,
        sum(worth) AS worth
    FROM (
        SELECT *, avg(n_words) OVER (PARTITION BY line_no, piece) AS worth
        FROM (SELECT *, count(*) OVER (PARTITION BY line_no, phrase_no) AS n_words FROM words)
    )
    GROUP BY line_no, phrase_no
)
SELECT
    line_no,
    begin_offset,
    end_offset,
    text[begin_offset + 1:end_offset] AS phrase,
    worth / max(worth) OVER (PARTITION BY line_no) AS score
FROM phrases JOIN texts USING (line_no)
