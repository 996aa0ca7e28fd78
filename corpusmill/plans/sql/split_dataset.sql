SELECT id AS review_id, ${split_of_id} AS split, CASE is_positive WHEN 0 THEN 1 WHEN 1 THEN 0 END AS is_negative
FROM (SELECT review_id AS id, is_positive FROM reviews)
