-- Order ids on more than one raw row.
SELECT order_id, count(*) AS count FROM raw_orders GROUP BY order_id HAVING count(*) > 1
