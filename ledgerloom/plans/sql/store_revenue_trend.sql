-- Daily store revenue with the sum over the seven days that end there.
WITH daily AS ({daily_sales_by_store_region})
SELECT d.order_date, d.store_id, d.store_name, d.region, d.revenue, CAST(sum(w.revenue) AS DECIMAL(38,2)) AS revenue_7d
FROM daily d JOIN daily w ON w.store_id = d.store_id AND w.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY ALL
