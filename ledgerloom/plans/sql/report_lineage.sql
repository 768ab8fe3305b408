-- Order rows and revenue per landed file behind each figure of three reports.
WITH e AS ({orders_enriched}),
k AS (
  SELECT 'daily_sales' AS report, strftime(order_ts_parsed, '%Y-%m-%d') AS report_key, source_file, quantity * unit_price AS amount FROM e
  UNION ALL SELECT 'product_sales', product_id, source_file, quantity * unit_price FROM e
  UNION ALL SELECT 'customer_sales', customer_id, source_file, quantity * unit_price FROM e)
SELECT report, report_key, source_file, count(*), sum(amount) FROM k GROUP BY ALL
