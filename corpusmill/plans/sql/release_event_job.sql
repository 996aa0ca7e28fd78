WITH texts AS ${release_lines},
spans AS ${text_spans}
SELECT file_name, line, event_index, role, event_type, triggers, list_sort(list(DISTINCT mention)) AS mentions
FROM ${span_events} JOIN spans USING (id, entity_index) JOIN texts USING (id)
WHERE kind = 'name'
GROUP BY ALL
