WITH newest AS (
    SELECT line_no, job, arg_max(named, delivery_id) AS named
    FROM ${delivery_items}
    WHERE items IS NOT NULL
    GROUP BY ALL
)
SELECT
    line_no,
    movie_id,
    name,
    plot,
    [item ->> '$.Text' FOR item IN p.named] AS keyphrases,
    [item ->> '$.Text' FOR item IN e.named IF (item ->> '$.Type') = 'PERSON'] AS persons,
    [item ->> '$.Text' FOR item IN e.named IF (item ->> '$.Type') = 'LOCATION'] AS location,
    [item ->> '$.Text' FOR item IN e.named IF (item ->> '$.Type') = 'EVENT'] AS event,
    [item ->> '$.Text' FOR item IN e.named IF (item ->> '$.Type') = 'ORGANIZATION'] AS organization
FROM plots
JOIN (SELECT DISTINCT movie_id, name FROM movies) USING (movie_id)
JOIN (FROM newest WHERE job = 'phrases') AS p USING (line_no)
JOIN (FROM newest WHERE job = 'entities') AS e USING (line_no)
