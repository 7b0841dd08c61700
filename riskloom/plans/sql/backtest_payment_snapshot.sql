-- Three-month payment rows, amount and quiet days of each store at its first bad month end.
WITH anchors AS (
  SELECT store_id, last_day(min(try_strptime(month, '%Y%m'))) AS as_of FROM performance
  WHERE bad_rate >= 0.2 AND try_strptime(month, '%Y%m') IS NOT NULL GROUP BY store_id
), p AS (
  SELECT a.store_id, a.as_of, pm.created_at, pm.amount FROM anchors a
  JOIN payments pm ON pm.store_id = a.store_id AND pm.status = 'S' AND pm.created_at <= CAST(a.as_of AS TIMESTAMP)
), vis AS (SELECT store_id, count(*) AS n FROM p GROUP BY store_id),
w AS (SELECT store_id, created_at, amount FROM p WHERE created_at > as_of - INTERVAL 3 MONTH),
agg AS (SELECT store_id, count(*) AS c, coalesce(sum(amount), 0) AS a FROM w GROUP BY store_id),
daily AS (SELECT store_id, CAST(created_at AS DATE) AS d, sum(amount) AS tot FROM w GROUP BY ALL),
pos AS (SELECT store_id, count(*) FILTER (WHERE tot > 0) AS pos FROM daily GROUP BY store_id)
SELECT a.store_id, a.as_of,
  CAST(CASE WHEN vis.n IS NULL THEN -1 ELSE coalesce(agg.c, 0) END AS BIGINT) AS payments_3m,
  CAST(CASE WHEN vis.n IS NULL THEN -1 ELSE coalesce(agg.a, 0) END AS DOUBLE) AS amount_3m,
  CAST(CASE WHEN vis.n IS NULL THEN -1
       ELSE datediff('day', CAST(a.as_of - INTERVAL 3 MONTH AS DATE), a.as_of) - coalesce(pos.pos, 0) END AS BIGINT) AS zero_days_3m
FROM anchors a LEFT JOIN vis USING (store_id) LEFT JOIN agg USING (store_id) LEFT JOIN pos USING (store_id)
