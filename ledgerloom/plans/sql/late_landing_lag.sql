-- Lag of update times behind the landing time per file.
WITH t AS (
  SELECT source_file, landed_at,
         CAST(floor(epoch(landed_at)) AS BIGINT) - CAST(epoch(coalesce(
           CASE WHEN regexp_full_match(updated_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(updated_ts, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(updated_ts, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(updated_ts, '%m/%d/%Y %H:%M') END)) AS BIGINT) AS lag
  FROM raw_orders
), r AS (
  SELECT source_file, lag, row_number() OVER (PARTITION BY source_file ORDER BY lag) AS place, count(*) OVER (PARTITION BY source_file) AS n
  FROM t WHERE lag IS NOT NULL
), p AS (SELECT source_file, min(lag) AS p95 FROM r WHERE 100 * place >= 95 * n GROUP BY 1)
SELECT source_file, max(landed_at), count(*), count(lag), min(lag), avg(lag), any_value(p95), max(lag)
FROM t LEFT JOIN p USING (source_file)
GROUP BY source_file
