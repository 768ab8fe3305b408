-- Revenue per store over uncleaned rows with a positive quantity.
SELECT store_id, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM raw_orders WHERE quantity > 0 GROUP BY 1 ORDER BY revenue DESC, store_id ASC NULLS LAST
