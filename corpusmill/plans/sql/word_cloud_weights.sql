SELECT
    row_number() OVER (ORDER BY count(*) DESC, lemma)::INT AS rank,
    lemma AS word,
    count(*) AS occurrences,
    count(*) / max(count(*)) OVER () AS weight
FROM ${plot_lemmas}
WHERE length(lemma) > 1 AND lemma NOT IN ${stop_words}
GROUP BY lemma
QUALIFY rank <= 100
