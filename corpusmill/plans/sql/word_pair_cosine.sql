WITH known AS ${complete_vectors}
SELECT word_pairs.*, list_sum([x::DOUBLE * b.vector[i] FOR x, i IN a.vector]) / nullif(a.norm * b.norm, 0) AS cosine
FROM word_pairs
LEFT JOIN known AS a ON a.word = lower(word1)
LEFT JOIN known AS b ON b.word = lower(word2)
