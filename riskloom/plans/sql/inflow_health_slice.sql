-- Quiet days in (T-3 months, T] and best/worst 7-day rolling takings on the
-- zero-filled daily series between the first and last payment dates inside it.
WITH p AS (
  SELECT store_id, created_at, amount FROM payments
  WHERE status = 'S' AND created_at <= TIMESTAMP '2024-09-30 00:00:00'
), vis AS (SELECT store_id, count(*) AS n FROM p GROUP BY store_id),
w AS (
  SELECT store_id, CAST(created_at AS DATE) AS d, coalesce(sum(amount), 0) AS tot
  FROM p WHERE created_at > CAST(DATE '2024-09-30' - INTERVAL 3 MONTH AS TIMESTAMP)
  GROUP BY store_id, CAST(created_at AS DATE)
), span AS (SELECT store_id, min(d) AS d0, max(d) AS d1 FROM w GROUP BY store_id),
spine AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM span
), series AS (
  SELECT sp.store_id, sp.d, coalesce(w.tot, 0) AS tot FROM spine sp LEFT JOIN w USING (store_id, d)
), roll AS (
  SELECT store_id, sum(tot) OVER (PARTITION BY store_id ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r
  FROM series
), ext AS (SELECT store_id, max(r) AS best, min(r) AS worst FROM roll GROUP BY store_id),
pos AS (SELECT store_id, count(*) FILTER (WHERE tot > 0) AS pos FROM w GROUP BY store_id)
SELECT s.store_id,
  CAST(CASE WHEN vis.n IS NULL THEN -1
       ELSE datediff('day', CAST(DATE '2024-09-30' - INTERVAL 3 MONTH AS DATE), DATE '2024-09-30') - coalesce(pos.pos, 0) END AS BIGINT) AS zero_days,
  CAST(CASE WHEN vis.n IS NULL THEN -1 ELSE coalesce(ext.best, 0) END AS DOUBLE) AS best_7d,
  CAST(CASE WHEN vis.n IS NULL THEN -1 ELSE coalesce(ext.worst, 0) END AS DOUBLE) AS worst_7d
FROM (SELECT DISTINCT store_id FROM stores) s
LEFT JOIN vis USING (store_id) LEFT JOIN ext USING (store_id) LEFT JOIN pos USING (store_id)
