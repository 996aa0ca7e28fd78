SELECT
    delivery_id,
    line_no,
    job,
    CASE
        WHEN items IS NOT NULL THEN 'ok'
        WHEN json_type(record, '$.ErrorCode') = 'VARCHAR' THEN 'error'
        ELSE 'malformed'
    END AS status,
    if(status = 'error', record ->> '$.ErrorCode', NULL) AS error_code,
    len(items)::INT AS n_items,
    [item ->> '$.Text' FOR item IN named] AS texts,
    list_max([
        (item ->> '$.Score')::DOUBLE FOR item IN items IF json_type(item, '$.Score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    ]) AS top_score
FROM ${delivery_items}
