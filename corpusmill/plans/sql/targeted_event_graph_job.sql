WITH texts AS ${release_lines},
spans AS (SELECT *, score > 0.5 AND NOT isnan(score) AS passes FROM ${text_spans}),
confident AS (
    SELECT id, sentence, entity_index, max(score) * 100 AS weight FROM spans WHERE kind = 'name' AND passes GROUP BY ALL
),
triggers AS (SELECT id, begin_offset AS trigger_offset, passes FROM spans WHERE kind = 'trigger'),
names AS (
    SELECT id, entity_index, if(passes, mention, NULL) AS dst_label
    FROM spans
    WHERE kind = 'name'
    QUALIFY row_number() OVER (PARTITION BY id, entity_index ORDER BY length(mention) DESC, begin_offset DESC) = 1
)
SELECT
    file_name, line, 'tr' || event_index AS src, 'en' || entity_index AS dst, event_type, role, weight,
    if(passes, event_type, NULL) AS src_label, dst_label
FROM ${span_events}
JOIN confident USING (id, sentence, entity_index)
JOIN triggers USING (id, trigger_offset)
JOIN names USING (id, entity_index)
JOIN texts USING (id)
WHERE event_type IN ('CORPORATE_ACQUISITION', 'CORPORATE_MERGER', 'TENDER_OFFERING')
