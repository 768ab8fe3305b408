-- Status of each order's latest readable event.
WITH se AS (WITH docs AS (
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
SELECT file_name, element_index, event_index, order_id, CASE WHEN json_type(e, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.status') END AS status, CASE WHEN json_type(e, '$.event_ts') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(e, '$.event_ts') END AS event_ts FROM ev),
t AS (
  SELECT order_id, lower(status) AS status,
         coalesce(CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') END,
                  CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') END) AS status_at
  FROM se WHERE order_id IS NOT NULL AND status IS NOT NULL
), k AS (SELECT * FROM t WHERE status_at IS NOT NULL),
m AS (SELECT order_id, max(status_at) AS status_at, count(*) AS n_events FROM k GROUP BY 1)
SELECT m.order_id, max(k.status) AS status, m.status_at, m.n_events
FROM m JOIN k ON k.order_id = m.order_id AND k.status_at = m.status_at
GROUP BY m.order_id, m.status_at, m.n_events
