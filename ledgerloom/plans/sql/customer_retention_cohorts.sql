-- Customers and revenue per first-order month and months since.
WITH o AS (
  SELECT customer_id, quantity * unit_price AS value, date_trunc('month', order_ts_parsed) AS month
  FROM ({clean_orders_expect}) WHERE customer_id <> 'C99999'
), c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE), CAST(date_diff('month', cohort, month) AS INTEGER), any_value(size),
       count(DISTINCT customer_id), CAST(sum(value) AS DECIMAL(38,2))
FROM o JOIN c USING (customer_id) JOIN s USING (cohort)
GROUP BY 1, 2
