-- Clean orders and revenue per discount code.
SELECT discount_code, count(*) AS order_rows, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM ({clean_orders_expect})
GROUP BY 1
