SELECT * REPLACE (
    nullif(catalog_id, '') AS catalog_id,
    nullif(name, '') AS name,
    nullif(release_date, '') AS release_date,
    if(isnan(box_office_revenue), NULL, box_office_revenue) AS box_office_revenue,
    if(isnan(runtime), NULL, runtime) AS runtime,
    nullif(languages, '') AS languages,
    nullif(countries, '') AS countries,
    nullif(genres, '') AS genres
)
FROM movies
