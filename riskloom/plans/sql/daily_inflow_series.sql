-- Zero-filled daily successful totals from each store's first to last visible payment day.
WITH p AS (
  SELECT store_id, CAST(created_at AS DATE) AS d, amount FROM payments
  WHERE status = 'S' AND created_at <= TIMESTAMP '2024-09-30 00:00:00'
), daily AS (SELECT store_id, d, coalesce(sum(amount), 0) AS total, count(*) AS payments FROM p GROUP BY store_id, d),
span AS (SELECT store_id, min(d) AS d0, max(d) AS d1 FROM daily GROUP BY store_id),
spine AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM span
)
SELECT sp.store_id, sp.d AS day, CAST(coalesce(daily.total, 0) AS DECIMAL(28,2)) AS total,
       CAST(coalesce(daily.payments, 0) AS BIGINT) AS payments
FROM spine sp LEFT JOIN daily USING (store_id, d)
