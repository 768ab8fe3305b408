-- Number of duplicated order ids.
SELECT count(*) AS dup_order_id_groups FROM (SELECT order_id FROM raw_orders GROUP BY order_id HAVING count(*) > 1)
