-- Distinct raw product ids with row counts and catalogue match.
SELECT r.product_id, count(*) AS n,
       coalesce(bool_or(p.product_id IS NOT NULL), false) AS in_catalogue
FROM raw_orders r LEFT JOIN products p ON r.product_id = p.product_id
GROUP BY r.product_id
