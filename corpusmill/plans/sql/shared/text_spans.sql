-- The mentions and triggers in the enclosing statement's "texts (id, text)" relation.
WITH RECURSIVE entries AS (FROM lexicon WHERE kind IN ('name', 'trigger')),
characters AS (
    SELECT id, unnest(found) AS c, (generate_subscripts(found, 1) - 1)::INT AS begin_offset
    FROM (SELECT id, regexp_extract_all(text, '(?s).') AS found FROM texts)
),
starts AS (
    SELECT id, begin_offset, substr(text, begin_offset + 1, 200) AS ahead
    FROM texts JOIN (
        FROM characters
        QUALIFY NOT regexp_matches(lag(c, 1, ' ') OVER (PARTITION BY id ORDER BY begin_offset), '[\pL\pN]')
    ) USING (id)
),
stretches AS (
    SELECT id, begin_offset, left(ahead, n) AS mention
    FROM (SELECT *, unnest((SELECT list(DISTINCT length(entry)) FROM entries)) AS n FROM starts)
    WHERE n <= length(ahead) AND NOT regexp_matches(substr(ahead, n + 1, 1), '[\pL\pN]')
),
patterns (type, pattern) AS (
    VALUES
        ('MONETARY_VALUE', '(?i)^(\$[0-9]+(?:[,.][0-9]+)*(?: million| billion)?)(?:[^\pL\pN]|$)'),
        (
            'DATE',
            '(?i)^((?:january|february|march|april|may|june|july|august|september|october|november|december)'
                || ' [0-9]{1,2}, [0-9]{4})(?:[^\pL\pN]|$)'
        )
),
candidates (id, kind, begin_offset, mention, type, canonical, score, by_pattern) AS (
    SELECT id, kind, begin_offset, mention, tag, base, weight, false
    FROM stretches JOIN entries ON lower(mention) = entry
    UNION ALL
    SELECT id, 'name', begin_offset, regexp_extract(ahead, pattern, 1) AS found, type, lower(found), 1, true
    FROM starts JOIN patterns ON type = if(starts_with(ahead, '$'), 'MONETARY_VALUE', 'DATE')
    WHERE CASE WHEN regexp_matches(ahead, '^(\$|\w+ [0-9]+,)') THEN regexp_matches(ahead, pattern) END
),
numbered AS MATERIALIZED (
    SELECT
        *,
        (begin_offset + length(mention))::INT AS end_offset,
        row_number() OVER (PARTITION BY id, kind ORDER BY begin_offset, length(mention) DESC, by_pattern) AS n
    FROM candidates
),
walk (id, kind, n, taken, reach) AS (
    SELECT id, kind, n, true, end_offset FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.id, c.kind, c.n, c.begin_offset >= w.reach, if(c.begin_offset >= w.reach, c.end_offset, w.reach)
    FROM walk AS w JOIN numbered AS c ON c.id = w.id AND c.kind = w.kind AND c.n = w.n + 1
)
SELECT
    id, kind, begin_offset, end_offset, mention, type, canonical, score,
    len(regexp_extract_all(left(text, begin_offset + 1), '[.!?][' || ${white_space} || ']')) AS sentence,
    (dense_rank() OVER (PARTITION BY id, kind ORDER BY first_offset) - 1)::INT AS entity_index
FROM texts JOIN (
    SELECT *, min(begin_offset) OVER (PARTITION BY id, kind, type, canonical) AS first_offset
    FROM numbered JOIN walk USING (id, kind, n)
    WHERE taken
) USING (id)
