-- Each (line_no, field, value) of the search documents once, with the film name as a sixth field.
SELECT line_no, field, unnest(list_distinct(listed)) AS value
FROM (
    SELECT
        line_no,
        unnest(['keyphrases', 'persons', 'location', 'event', 'organization', 'name']) AS field,
        unnest([keyphrases, persons, location, event, organization, [name]]) AS listed
    FROM ${movie_annotation_job}
)
