SELECT
    split,
    count(*) AS n,
    count(*) FILTER (is_negative = 1 AND predicted = 1) AS tp,
    count(*) FILTER (is_negative = 0 AND predicted = 1) AS fp,
    count(*) FILTER (is_negative = 1 AND predicted = 0) AS fn,
    count(*) FILTER (is_negative = 0 AND predicted = 0) AS tn,
    (tp + tn) / n AS accuracy,
    tp / nullif(tp + fp, 0) AS precision_score,
    tp / nullif(tp + fn, 0) AS recall_score,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    avg(if(wrongness > 40, wrongness, ln(1 + exp(wrongness)))) AS log_loss
FROM (
    SELECT *, if(is_negative = 1, -margin, margin) AS wrongness
    FROM ${score_reviews} JOIN ${split_dataset} USING (review_id)
    WHERE is_negative IS NOT NULL
)
GROUP BY split
