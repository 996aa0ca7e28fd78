SELECT
    (row_number() OVER (ORDER BY line_no) - 1)::INT AS position,
    line_no,
    movie_id,
    plot,
    len(string_split(coalesce(plot, ''), ' '))::INT AS word_count
FROM plots
ORDER BY line_no
LIMIT 4000
