SELECT
    (row_number() OVER (ORDER BY freq_rank) - 1)::INT AS position,
    word,
    vector,
    [x::DOUBLE / if(norm = 0, 1, norm) FOR x IN vector] AS unit_vector
FROM ${complete_vectors}
WHERE regexp_full_match(word, '[^' || ${white_space} || ']+')
ORDER BY freq_rank
LIMIT 400
