SELECT review_id, review_time, margin, score, predicted FROM reviews JOIN ${score_reviews} USING (review_id)
