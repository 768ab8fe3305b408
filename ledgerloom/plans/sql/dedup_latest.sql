-- Newest row per order id over every raw row.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY coalesce(CASE WHEN regexp_full_match(updated_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(updated_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(updated_ts, '%m/%d/%Y %H:%M') END) DESC NULLS LAST, order_ts ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, store_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST, updated_ts ASC NULLS LAST, discount_code ASC NULLS LAST, source_file ASC NULLS LAST, landed_at ASC NULLS LAST) AS rn FROM raw_orders
)
SELECT order_id, order_ts, customer_id, product_id, store_id, quantity, unit_price, updated_ts, discount_code, source_file, landed_at FROM ranked WHERE rn = 1
