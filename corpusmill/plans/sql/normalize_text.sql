SELECT page_id, ${normalized_raw} AS text FROM (SELECT page_id, html AS raw FROM pages)
