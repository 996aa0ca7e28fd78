SELECT word, freq_rank, vector, sqrt(list_sum([x::DOUBLE * x::DOUBLE FOR x IN vector])) AS norm
FROM word_vectors
WHERE len(vector) = 50 AND len([x FOR x IN vector IF isfinite(x)]) = 50
