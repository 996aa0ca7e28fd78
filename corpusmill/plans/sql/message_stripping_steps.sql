SELECT
    message_id,
    (n_bytes - length(headless))::INT AS n_header,
    (length(headless) - length(text))::INT AS n_quoted,
    (length(text) - length(body))::INT AS n_footer,
    length(body)::INT AS n_body
FROM ${unquoted_messages} JOIN ${message_bodies} USING (message_id)
