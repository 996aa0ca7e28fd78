SELECT line_no, coalesce(string_agg(lemma, ' ' ORDER BY pos), '') AS text_clean
FROM plots LEFT JOIN ${plot_lemmas} USING (line_no)
GROUP BY line_no
