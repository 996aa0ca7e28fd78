WITH cut AS (
    SELECT
        *,
        string_split(regexp_replace(text, ${outer_white_space}, '', 'g'), chr(10)) AS lines,
        list_max([i FOR line, i IN lines IF trim(regexp_replace(line, ${outer_white_space}, '', 'g'), '-') = ''])
            AS last_rule
    FROM ${unquoted_messages}
)
SELECT message_id, category, if(last_rule > 1, array_to_string(lines[:last_rule - 1], chr(10)), text) AS body FROM cut
