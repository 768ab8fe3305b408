-- First and latest order of each known customer.
WITH o AS (SELECT * FROM ({clean_orders_expect}) WHERE customer_id <> 'C99999'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts_parsed, order_id) AS up,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_ts_parsed DESC, order_id DESC) AS down,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM o
)
SELECT f.customer_id, f.order_id, f.order_ts_parsed, l.order_id, l.order_ts_parsed,
       date_diff('day', CAST(f.order_ts_parsed AS DATE), CAST(l.order_ts_parsed AS DATE)), f.n
FROM r f JOIN r l ON l.customer_id = f.customer_id AND l.down = 1
WHERE f.up = 1
