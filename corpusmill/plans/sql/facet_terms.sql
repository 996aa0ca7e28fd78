SELECT
    field,
    row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value)::INT AS rank,
    value,
    count(*) AS n_documents,
    (SELECT count(*) FROM ${movie_annotation_job}) AS total_documents
FROM ${facet_values}
WHERE field <> 'name'
GROUP BY field, value
QUALIFY rank <= 25
