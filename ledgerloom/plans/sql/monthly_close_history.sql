-- Clean orders per order month, worked out anew over the rows landed before each month end.
WITH closes AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS close_date
  FROM raw_orders),
typed AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(updated_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_ts, '%Y-%m-%d %H:%M:%S') END,
                     CASE WHEN regexp_full_match(updated_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(updated_ts, '%m/%d/%Y %H:%M') END) AS upd,
         coalesce(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') END,
                  CASE WHEN regexp_full_match(order_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END) AS placed
  FROM raw_orders WHERE order_id IS NOT NULL AND quantity > 0 AND product_id IS NOT NULL),
known AS (
  SELECT close_date, CAST(date_trunc('month', placed) AS DATE) AS order_month, coalesce(quantity * unit_price, 0) AS amount
  FROM closes JOIN typed ON landed_at < close_date
  QUALIFY row_number() OVER (
    PARTITION BY close_date, order_id
    ORDER BY upd DESC NULLS LAST, order_ts NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, store_id NULLS LAST, quantity NULLS LAST,
             unit_price NULLS LAST, updated_ts NULLS LAST, discount_code NULLS LAST, source_file NULLS LAST, landed_at NULLS LAST) = 1),
months AS (SELECT close_date, order_month, count(*) AS orders, sum(amount) AS revenue FROM known GROUP BY ALL)
SELECT m.close_date, m.order_month, m.orders, m.revenue, m.revenue - coalesce(p.revenue, 0)
FROM months m LEFT JOIN months p ON p.close_date = m.close_date - INTERVAL 1 MONTH AND p.order_month IS NOT DISTINCT FROM m.order_month
