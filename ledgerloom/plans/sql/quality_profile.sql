-- Baseline quality counts over the raw orders.
SELECT 'bad_order_ts' AS "check", count(*) FILTER (WHERE (CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS n FROM raw_orders
UNION ALL SELECT 'null_updated_ts', count(*) FILTER (WHERE updated_ts IS NULL) FROM raw_orders
UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) FROM raw_orders
UNION ALL SELECT 'missing_product_id', count(*) FILTER (WHERE product_id IS NULL OR product_id = '') FROM raw_orders
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE customer_id = 'C99999') FROM raw_orders
UNION ALL SELECT 'duplicate_order_id_groups', count(*) FROM (SELECT order_id FROM raw_orders GROUP BY 1 HAVING count(*) > 1)
