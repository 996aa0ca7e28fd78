SELECT
    doc_id, entity_index, mention_index, text, type, score, group_score,
    count(*) OVER (PARTITION BY doc_id, entity_index)::INT AS n_mentions
FROM ${flatten_mentions}
QUALIFY 1 = row_number() OVER (
    PARTITION BY doc_id, entity_index ORDER BY coalesce(length(text), 0) DESC, mention_index DESC
)
