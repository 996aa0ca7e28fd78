SELECT
    unnest(['review_id', 'review_text', 'summary', 'verified', 'review_time', 'log_votes', 'is_positive'])
        AS column_name,
    unnest(range(7))::INT AS position,
    unnest(['bigint', 'string', 'string', 'boolean', 'bigint', 'double', 'int']) AS data_type,
    count(*) AS n_rows,
    count(*) - unnest([
        count(review_id), count(review_text), count(summary), count(verified), count(review_time),
        count(if(isnan(log_votes), NULL, log_votes)), count(is_positive)
    ]) AS n_missing
FROM reviews
