-- Product pairs that share an order of the event feed.
WITH b AS (
  SELECT DISTINCT i.order_id, i.product_id, p.product_name FROM ({flatten_line_items}) i JOIN products p USING (product_id) WHERE i.order_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id, y.product_id, x.product_name, y.product_name, count(*), any_value(nx.orders), any_value(ny.orders),
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(nx.orders)::DOUBLE * any_value(ny.orders))
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2, 3, 4
