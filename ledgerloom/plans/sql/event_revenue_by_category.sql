-- Revenue and units per category from the event feed's line items.
WITH li AS (WITH docs AS (
  SELECT f.file_name, CAST(i AS INTEGER) AS element_index, json_extract(f.body, '$[' || i || ']') AS doc, f.loaded_at
  FROM (SELECT * FROM order_event_files WHERE json_valid(body) AND json_type(body) = 'ARRAY') f,
       range(CAST(json_array_length(f.body) AS BIGINT)) t(i)
),
items AS (
  SELECT d.file_name, d.element_index, CAST(j AS INTEGER) AS item_index,
         CASE WHEN json_type(d.doc, '$.order_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d.doc, '$.order_id') END AS order_id, CASE WHEN json_type(d.doc, '$.customer_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(d.doc, '$.customer_id') END AS customer_id,
         json_extract(d.doc, '$.line_items[' || j || ']') AS item
  FROM (SELECT * FROM docs WHERE json_type(doc, '$.line_items') = 'ARRAY') d,
       range(CAST(json_array_length(d.doc, '$.line_items') AS BIGINT)) t(j)
)
SELECT file_name, element_index, item_index, order_id, customer_id,
       CASE WHEN json_type(item, '$.product_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(item, '$.product_id') END AS product_id,
       CASE WHEN json_type(item, '$.quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(item, '$.quantity'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER)
            WHEN json_type(item, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER)
            WHEN json_type(item, '$.quantity') = 'DOUBLE' AND TRY_CAST(json_extract_string(item, '$.quantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(item, '$.quantity') AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(json_extract_string(item, '$.quantity') AS DOUBLE) AS INTEGER)
       END AS quantity,
       CASE WHEN json_type(item, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string(item, '$.unit_price') AS DECIMAL(12,2)) END AS unit_price
FROM items)
SELECT p.category, CAST(sum(li.quantity * li.unit_price) AS DECIMAL(38,2)) AS revenue, CAST(sum(li.quantity) AS BIGINT) AS units
FROM li JOIN products p ON li.product_id = p.product_id
WHERE li.quantity IS NOT NULL AND li.unit_price IS NOT NULL
GROUP BY 1
