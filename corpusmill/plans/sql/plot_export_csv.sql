SELECT line_no, left(whole, 5000) AS text, length(whole) > 5000 AS truncated
FROM (SELECT line_no, ${normalized_raw} AS whole FROM (SELECT line_no, plot AS raw FROM plots))
