SELECT
    d.*,
    (SELECT count(*) FROM ${annotation_spans} WHERE doc_id = d.doc_id) AS n_spans,
    (SELECT count(*) FROM ${join_events_entities} WHERE doc_id = d.doc_id) AS n_flat_rows,
    (SELECT count(DISTINCT event_index) FROM ${compact_events} WHERE doc_id = d.doc_id) AS n_events,
    (SELECT count(*) FROM ${event_graph_nodes} WHERE doc_id = d.doc_id) AS n_nodes,
    (SELECT count(*) FROM ${event_graph_edges} WHERE doc_id = d.doc_id) AS n_edges,
    (SELECT count(*) FROM ${event_arguments} WHERE doc_id = d.doc_id AND NOT in_range) AS n_unlinked
FROM (SELECT DISTINCT doc_id, file_name, file_line FROM event_annotations) AS d
