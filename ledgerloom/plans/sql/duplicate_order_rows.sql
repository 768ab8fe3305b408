-- Every copy of each repeated non-null order id.
SELECT order_id, order_ts, customer_id, product_id, store_id, quantity, unit_price, updated_ts, discount_code, source_file, landed_at FROM raw_orders
WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
