SELECT
    message_id,
    category,
    n_bytes,
    regexp_extract(text, '(?s)\n\n(.*)', 1) AS headless,
    coalesce(array_to_string([
        line
        FOR line IN string_split(headless, chr(10))
        IF NOT regexp_matches(line, 'writes in|writes:|wrote:|says:|said:|^(In article|Quoted from|\||>)')
    ], chr(10)), '') AS text
FROM ${message_folder_scan}
