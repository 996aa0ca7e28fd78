WITH present AS (
    SELECT review_id, split, review_time::DOUBLE AS t, if(isfinite(log_votes), log_votes, NULL) AS v
    FROM reviews JOIN ${split_dataset} USING (review_id)
),
fitted AS (
    SELECT
        coalesce(avg(t), 0) AS t_mean, coalesce(min(t), 0) AS t_min, nullif(max(t) - min(t), 0) AS t_range,
        coalesce(avg(v), 0) AS v_mean, coalesce(min(v), 0) AS v_min, nullif(max(v) - min(v), 0) AS v_range
    FROM present
    WHERE split = 'train'
)
SELECT
    review_id,
    split,
    coalesce(t, f.t_mean) AS time_filled,
    coalesce(v, f.v_mean) AS votes_filled,
    (time_filled - f.t_min) / coalesce(f.t_range, 1) AS time_scaled,
    (votes_filled - f.v_min) / coalesce(f.v_range, 1) AS votes_scaled
FROM (SELECT *, (SELECT fitted FROM fitted) AS f FROM present)
