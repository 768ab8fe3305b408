-- Rejected rows per combination of reasons.
WITH rejected AS (
  SELECT order_id, order_ts, customer_id, product_id, store_id, quantity, unit_price, updated_ts, discount_code, source_file, landed_at, concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
           CASE WHEN quantity <= 0 THEN 'invalid_quantity' END,
           CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
           CASE WHEN coalesce(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(order_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END) IS NULL THEN 'invalid_date' END) AS rejection_reason
  FROM raw_orders
)
SELECT rejection_reason, count(*) AS n FROM rejected WHERE rejection_reason <> ''
GROUP BY 1 ORDER BY n DESC, rejection_reason ASC
