WITH texts AS (SELECT release_id AS id, text FROM press_releases)
SELECT id AS release_id, begin_offset, end_offset, mention, type, score FROM ${text_spans} WHERE kind = 'name'
