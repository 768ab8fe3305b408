-- The newest document of each order in the event feed against the landed orders.
WITH h AS (
  SELECT h.*, f.loaded_at FROM ({event_headers}) h JOIN order_event_files f USING (file_name) WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY f.loaded_at DESC, file_name DESC, element_index DESC) = 1),
i AS (SELECT file_name, element_index, sum(quantity * unit_price) AS amount FROM ({flatten_line_items}) GROUP BY ALL),
c AS ({clean_orders_latest})
SELECT h.order_id,
       CASE WHEN c.order_id IS NOT NULL THEN 'clean' WHEN h.order_id IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) THEN 'rejected' ELSE 'missing' END,
       CASE WHEN c.order_id IS NOT NULL THEN h.customer_id IS NOT DISTINCT FROM c.customer_id END,
       i.amount, c.quantity * c.unit_price, i.amount - c.quantity * c.unit_price
FROM h LEFT JOIN i USING (file_name, element_index) LEFT JOIN c ON c.order_id = h.order_id
