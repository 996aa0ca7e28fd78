SELECT * REPLACE (
    nullif(review_text, '') AS review_text,
    nullif(summary, '') AS summary,
    if(isnan(log_votes), NULL, log_votes) AS log_votes
)
FROM reviews
