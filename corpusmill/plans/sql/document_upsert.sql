SELECT movie_id, line_no, plot
FROM plots
WHERE movie_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY movie_id)
