-- Ten products with the highest revenue over uncleaned rows.
SELECT r.product_id, p.product_name, p.category, CAST(sum(r.quantity * r.unit_price) AS DECIMAL(38,2)) AS revenue
FROM raw_orders r JOIN products p ON r.product_id = p.product_id
WHERE r.quantity > 0 AND r.product_id <> ''
GROUP BY 1, 2, 3 ORDER BY revenue DESC, product_id LIMIT 10
