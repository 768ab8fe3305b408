-- Rows failing each quarantine rule.
WITH flags AS (
  SELECT r.*, coalesce(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(order_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END) AS order_ts_parsed,
         coalesce(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(order_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END) IS NOT NULL AS is_valid_date,
         quantity > 0 AS is_valid_quantity,
         product_id IS NOT NULL AS is_valid_product,
         customer_id <> 'C99999' AS is_valid_customer,
         coalesce(k.n = 1, false) AS is_valid_order_id
  FROM raw_orders r LEFT JOIN (SELECT order_id, count(*) AS n FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1) k
    ON r.order_id = k.order_id
)
SELECT 'invalid_date' AS rule, count(*) FILTER (WHERE NOT is_valid_date) AS n FROM flags
UNION ALL SELECT 'invalid_quantity', count(*) FILTER (WHERE NOT is_valid_quantity) FROM flags
UNION ALL SELECT 'missing_product_id', count(*) FILTER (WHERE NOT is_valid_product) FROM flags
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE NOT is_valid_customer) FROM flags
UNION ALL SELECT 'duplicate_order_id', count(*) FILTER (WHERE NOT is_valid_order_id) FROM flags
