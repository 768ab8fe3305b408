-- Rows left after each strict cleaning step and rows dropped by it.
WITH typed AS (SELECT *, CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS p FROM raw_orders),
s1 AS (SELECT * FROM typed WHERE p IS NOT NULL),
s2 AS (SELECT * FROM s1 WHERE quantity > 0),
s3 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY coalesce(CASE WHEN regexp_full_match(updated_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(updated_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(updated_ts, '%m/%d/%Y %H:%M') END) DESC NULLS LAST, order_ts ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, updated_ts ASC NULLS LAST, discount_code ASC NULLS LAST, source_file ASC NULLS LAST, landed_at ASC NULLS LAST) AS rn FROM s2) WHERE rn = 1),
s4 AS (SELECT * FROM s3 WHERE product_id IS NOT NULL),
c AS (SELECT (SELECT count(*) FROM typed) AS n0, (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2,
             (SELECT count(*) FROM s3) AS n3, (SELECT count(*) FROM s4) AS n4)
SELECT 'raw' AS step, 0 AS step_no, 0 AS dropped, n0 AS remaining FROM c
UNION ALL SELECT 'invalid_date', 1, n0 - n1, n1 FROM c
UNION ALL SELECT 'non_positive_quantity', 2, n1 - n2, n2 FROM c
UNION ALL SELECT 'duplicate_order_id', 3, n2 - n3, n3 FROM c
UNION ALL SELECT 'missing_product_id', 4, n3 - n4, n4 FROM c
