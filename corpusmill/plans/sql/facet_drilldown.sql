WITH everything AS ${facet_values},
top_location AS (
    SELECT field, value FROM everything WHERE field = 'location' GROUP BY ALL ORDER BY count(*) DESC, value LIMIT 1
),
located AS (FROM everything WHERE line_no IN (SELECT line_no FROM everything NATURAL JOIN top_location)),
top_organization AS (
    SELECT field, value FROM located WHERE field = 'organization' GROUP BY ALL ORDER BY count(*) DESC, value LIMIT 1
),
kept AS (FROM located WHERE line_no IN (SELECT line_no FROM located NATURAL JOIN top_organization))
SELECT
    field,
    row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value)::INT AS rank,
    value,
    count(*) AS n_documents,
    (SELECT count(DISTINCT line_no) FROM kept) AS total_documents
FROM kept
GROUP BY field, value
QUALIFY rank <= 25 OR field = 'name'
