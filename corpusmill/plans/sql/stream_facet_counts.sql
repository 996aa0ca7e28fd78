SELECT field, value, count(*) AS n_documents
FROM ${facet_values}
WHERE field <> 'name'
GROUP BY field, value
