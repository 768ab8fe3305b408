-- One row per status event of every parseable order document.
WITH docs AS (
  SELECT f.file_name, CAST(i AS INTEGER) AS element_index, json_extract(f.body, '$[' || i || ']') AS doc, f.loaded_at
  FROM (SELECT * FROM order_event_files WHERE json_valid(body) AND json_type(body) = 'ARRAY') f,
       range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
),
ev AS (
  SELECT d.file_name, d.element_index, CAST(j AS INTEGER) AS event_index,
         CASE WHEN json_type(d.doc, '$.order_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d.doc, '$.order_id') END AS order_id,
         json_extract(d.doc, '$.status_events[' || j || ']') AS e
  FROM (SELECT * FROM docs WHERE json_type(doc, '$.status_events') = 'ARRAY') d,
       range(CAST(json_array_length(d.doc, '$.status_events') AS BIGINT)) t(j)
)
SELECT file_name, element_index, event_index, order_id, CASE WHEN json_type(e, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.status') END AS status, CASE WHEN json_type(e, '$.event_ts') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.event_ts') END AS event_ts FROM ev
