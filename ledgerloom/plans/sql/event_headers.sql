-- Top-level fields of every parseable order document.
WITH docs AS (
  SELECT f.file_name, CAST(i AS INTEGER) AS element_index, json_extract(f.body, '$[' || i || ']') AS doc, f.loaded_at
  FROM (SELECT * FROM order_event_files WHERE json_valid(body) AND json_type(body) = 'ARRAY') f,
       range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
)
SELECT file_name, element_index, CASE WHEN json_type(doc, '$.order_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(doc, '$.order_id') END AS order_id, CASE WHEN json_type(doc, '$.customer_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(doc, '$.customer_id') END AS customer_id,
       CASE WHEN json_type(doc, '$.channel') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(doc, '$.channel') END AS channel
FROM docs
