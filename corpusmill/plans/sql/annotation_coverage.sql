SELECT
    line_no,
    movie_id,
    coalesce(found, false) AS has_movie,
    name,
    count(delivery_id) AS n_deliveries,
    max(delivery_id) FILTER (job = 'phrases' AND status = 'ok') AS phrases_delivery,
    max(delivery_id) FILTER (job = 'entities' AND status = 'ok') AS entities_delivery,
    has_movie AND phrases_delivery IS NOT NULL AND entities_delivery IS NOT NULL AS indexed
FROM plots
LEFT JOIN (SELECT DISTINCT movie_id, name, true AS found FROM movies) USING (movie_id)
LEFT JOIN ${annotation_jsonl_scan} USING (line_no)
GROUP BY line_no, movie_id, found, name
