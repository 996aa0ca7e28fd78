-- The lemma of each distinct token of the enclosing statement's "tokens" relation.
WITH forms AS (SELECT DISTINCT token FROM tokens),
irregular AS (SELECT entry, base FROM lexicon WHERE kind = 'irregular'),
candidates AS (
    SELECT token, token AS candidate FROM forms
    UNION ALL
    SELECT token, base FROM forms JOIN irregular ON token = entry
    UNION ALL
    SELECT token, left(token, length(token) - length(plural)) || singular
    FROM forms JOIN ${plural_endings} ON ends_with(token, plural)
    WHERE token NOT IN (SELECT entry FROM irregular)
)
SELECT token, coalesce(first(entry ORDER BY length(entry) NULLS LAST, entry), token) AS lemma
FROM candidates LEFT JOIN (SELECT entry FROM lexicon WHERE kind = 'noun') ON candidate = entry
GROUP BY token
