SELECT message_id, coalesce(string_agg(lemma, ' ' ORDER BY pos), '') AS text_clean
FROM messages LEFT JOIN ${message_lemmas} USING (message_id)
GROUP BY message_id
