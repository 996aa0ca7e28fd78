SELECT vec_id, norm, CASE WHEN norm = 0 THEN v WHEN norm > 0 THEN [x / norm FOR x IN v] END AS unit_vector
FROM (
    SELECT
        vec_id,
        embedding::DOUBLE[] AS v,
        if(len([x FOR x IN v IF isfinite(x)]) = len(v), sqrt(coalesce(list_sum([x * x FOR x IN v]), 0)), NULL) AS norm
    FROM embeddings
)
