-- Progress of the orders in the event feed, per store.
WITH e AS (
  SELECT order_id, lower(status) AS status,
         coalesce(CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN try_strptime(event_ts, '%Y-%m-%dT%H:%M:%SZ') END,
                  CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') END) AS event_at
  FROM ({flatten_status_events})
), p AS (
  SELECT order_id, min(event_at) FILTER (WHERE status = 'placed') AS placed, min(event_at) FILTER (WHERE status = 'delivered') AS delivered,
         bool_or(status = 'cancelled') AS cancelled
  FROM e WHERE order_id IS NOT NULL AND status IS NOT NULL AND event_at IS NOT NULL GROUP BY 1
)
SELECT s.store_id, s.store_name, s.region, count(*), count(delivered), count(*) FILTER (WHERE cancelled),
       CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE cancelled), 0) AS DECIMAL(38,2)),
       avg(epoch(delivered) - epoch(placed)) / 3600
FROM ({clean_orders_latest}) o JOIN p USING (order_id) JOIN stores s ON s.store_id = o.store_id
GROUP BY 1, 2, 3
