SELECT
    *,
    CASE job WHEN 'phrases' THEN record -> '$.KeyPhrases' WHEN 'entities' THEN record -> '$.Entities' END AS listed,
    if(json_type(listed) = 'ARRAY', json_extract(listed, '$[*]'), NULL) AS items,
    [item FOR item IN items IF json_type(item, '$.Text') = 'VARCHAR'] AS named
FROM (SELECT DISTINCT delivery_id, line_no, job, try_cast(payload AS JSON) AS record FROM plot_annotations)
