SELECT
    message_id,
    row_number() OVER (ORDER BY message_id) - 1 AS line,
    body.regexp_replace(${outer_white_space}, '', 'g').regexp_replace('[\r\n]', ' ', 'g') AS text
FROM ${message_bodies}
