-- Row count of each loaded table.
SELECT 'raw_orders' AS tbl, count(*) AS n FROM raw_orders
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'order_event_files', count(*) FROM order_event_files
