-- Dates where the strict-track and latest-track daily revenue differ.
WITH strict AS (WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END AS order_ts_parsed, coalesce(CASE WHEN regexp_full_match(updated_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(updated_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(updated_ts, '%m/%d/%Y %H:%M') END) AS upd FROM raw_orders
), kept AS (
  SELECT * FROM typed WHERE order_ts_parsed IS NOT NULL AND quantity > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY upd DESC NULLS LAST, order_ts ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, updated_ts ASC NULLS LAST, discount_code ASC NULLS LAST, source_file ASC NULLS LAST, landed_at ASC NULLS LAST) AS rn FROM kept
)
SELECT order_id, order_ts, customer_id, product_id, store_id, quantity, unit_price, updated_ts, discount_code, source_file, landed_at, order_ts_parsed FROM ranked WHERE rn = 1 AND product_id IS NOT NULL), 
enriched AS (
  SELECT s.* FROM strict s
  JOIN products p ON s.product_id = p.product_id
  JOIN (SELECT DISTINCT customer_id FROM customers) c ON s.customer_id = c.customer_id
), latest AS (WITH kept AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(updated_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(updated_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(updated_ts, '%m/%d/%Y %H:%M') END) AS upd FROM raw_orders
  WHERE order_id IS NOT NULL AND quantity > 0 AND product_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY upd DESC NULLS LAST, order_ts ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, updated_ts ASC NULLS LAST, discount_code ASC NULLS LAST, source_file ASC NULLS LAST, landed_at ASC NULLS LAST) AS rn FROM kept
)
SELECT order_id, coalesce(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(order_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END) AS order_ts_parsed, customer_id, product_id, store_id, quantity, unit_price, updated_ts
FROM ranked WHERE rn = 1),
a AS (SELECT CAST(order_ts_parsed AS DATE) AS d, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue FROM enriched GROUP BY 1),
b AS (SELECT CAST(order_ts_parsed AS DATE) AS d, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue FROM latest GROUP BY 1),
j AS (SELECT coalesce(a.d, b.d) AS order_date, a.revenue AS revenue_a, b.revenue AS revenue_b,
             CAST(coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS diff
      FROM a FULL OUTER JOIN b ON a.d IS NOT DISTINCT FROM b.d)
SELECT * FROM j WHERE abs(diff) > 0.01
