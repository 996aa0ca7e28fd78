SELECT *
FROM ${event_arguments}
WHERE entity_index IS NOT NULL AND score > 0.5 AND NOT isnan(score)
QUALIFY argument_index = max(argument_index) OVER (PARTITION BY doc_id, event_index, entity_index)
