-- Runs of applications at one store with gaps under an hour, by the gap to the application before.
WITH a AS (SELECT DISTINCT app_id, store_id, customer_id, applied_at, amount FROM applications WHERE product_code <> '1'),
g AS (
  SELECT *, coalesce(applied_at - lag(applied_at) OVER w >= INTERVAL 1 HOUR, true) AS starts
  FROM a WINDOW w AS (PARTITION BY store_id ORDER BY applied_at, app_id)),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY store_id ORDER BY applied_at, app_id) AS run FROM g)
SELECT store_id, min(applied_at) AS started_at, max(applied_at) AS ended_at, count(*) AS applications,
  count(DISTINCT customer_id) AS applicants, coalesce(sum(amount), 0) AS amount
FROM runs GROUP BY store_id, run HAVING count(*) >= 3
