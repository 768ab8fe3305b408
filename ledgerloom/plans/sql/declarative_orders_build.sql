-- Row counts of the six tables of the declarative build under the expectation policy.
WITH clean AS (
WITH typed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(order_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END) AS order_ts_parsed, coalesce(CASE WHEN regexp_full_match(updated_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(updated_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(updated_ts, '%m/%d/%Y %H:%M') END) AS upd FROM raw_orders
), kept AS (
  SELECT * FROM typed WHERE order_ts_parsed IS NOT NULL AND product_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY upd DESC NULLS LAST, order_ts ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, updated_ts ASC NULLS LAST, discount_code ASC NULLS LAST, source_file ASC NULLS LAST, landed_at ASC NULLS LAST) AS rn FROM kept
)
SELECT order_id, order_ts, customer_id, product_id, store_id, quantity, unit_price, updated_ts, discount_code, source_file, landed_at, order_ts_parsed FROM ranked
WHERE rn = 1 AND order_id IS NOT NULL AND coalesce(quantity > 0, false) AND coalesce(unit_price >= 0, false)
), enriched AS (
  SELECT s.*, p.product_name, p.category, c.customer_name, c.segment
  FROM clean s
  JOIN products p ON s.product_id = p.product_id
  JOIN (SELECT DISTINCT customer_id, customer_name, segment FROM customers) c ON s.customer_id = c.customer_id
  WHERE s.customer_id IS DISTINCT FROM 'C99999'
)
SELECT 'bronze_orders' AS table_name, (SELECT count(*) FROM raw_orders) AS row_count
UNION ALL SELECT 'silver_orders_clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'silver_orders_enriched', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'gold_daily_sales', (SELECT count(*) FROM (SELECT DISTINCT CAST(order_ts_parsed AS DATE) FROM enriched))
UNION ALL SELECT 'gold_product_sales', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category FROM enriched))
UNION ALL SELECT 'gold_customer_sales', (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_name, segment FROM enriched))
