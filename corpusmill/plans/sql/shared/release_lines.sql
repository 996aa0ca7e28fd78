SELECT
    release_id AS id,
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY release_id) - 1 AS line,
    text.regexp_replace('[\r\n]', ' ', 'g').regexp_replace(${outer_white_space}, '', 'g') AS text
FROM press_releases
