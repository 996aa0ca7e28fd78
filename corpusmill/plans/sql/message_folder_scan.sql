SELECT
    message_id,
    category,
    octet_length(content) AS n_bytes,
    coalesce(array_to_string([chr(('0x' || pair)::INT) FOR pair IN pairs], ''), '') AS text
FROM (SELECT *, regexp_extract_all(hex(content), '..') AS pairs FROM messages)
