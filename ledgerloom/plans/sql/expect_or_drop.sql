-- Raw rows failing each expectation.
SELECT 'valid_order_id' AS expectation, count(*) FILTER (WHERE order_id IS NULL) AS failed_rows FROM raw_orders
UNION ALL SELECT 'positive_quantity', count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) FROM raw_orders
UNION ALL SELECT 'non_negative_price', count(*) FILTER (WHERE NOT coalesce(unit_price >= 0, false)) FROM raw_orders
UNION ALL SELECT 'known_customer', count(*) FILTER (WHERE NOT coalesce(customer_id <> 'C99999', false)) FROM raw_orders
