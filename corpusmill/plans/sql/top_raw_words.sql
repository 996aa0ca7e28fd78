SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INT AS rank, token, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(plot, '[^' || ${white_space} || ']+')) AS token FROM plots)
GROUP BY token
QUALIFY rank <= 20
