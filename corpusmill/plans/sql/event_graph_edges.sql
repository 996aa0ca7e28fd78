SELECT doc_id, 'tr' || event_index AS src, 'en' || entity_index AS dst, role, score * 100 AS weight
FROM ${last_confident_arguments}
