WITH texts AS (SELECT line_no AS id, text FROM ${plot_export_csv}),
phrases AS (SELECT line_no, list(phrase ORDER BY begin_offset) AS phrases FROM ${detect_key_phrases} GROUP BY line_no)
SELECT
    line_no,
    movie_id,
    nullif(name, '') AS name,
    nullif(plot, '') AS plot,
    coalesce(phrases, []) AS keyphrases,
    coalesce(list(mention ORDER BY begin_offset) FILTER (type = 'PERSON'), []) AS persons,
    coalesce(list(mention ORDER BY begin_offset) FILTER (type = 'LOCATION'), []) AS location,
    coalesce(list(mention ORDER BY begin_offset) FILTER (type = 'EVENT'), []) AS event,
    coalesce(list(mention ORDER BY begin_offset) FILTER (type = 'ORGANIZATION'), []) AS organization
FROM plots
JOIN (SELECT DISTINCT movie_id, name FROM movies) USING (movie_id)
LEFT JOIN phrases USING (line_no)
LEFT JOIN ${text_spans} ON id = line_no AND kind = 'name'
GROUP BY ALL
