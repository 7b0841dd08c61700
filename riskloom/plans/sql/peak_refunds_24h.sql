-- For each refund the sum of all refunds in the 24 hours up to it, those at its instant included.
WITH r AS (SELECT store_id, created_at, coalesce(amount, 0) AS amount FROM refunds WHERE status = 'S'),
spans AS (
  SELECT t.store_id, t.created_at AS instant, sum(amount) AS total, count(*) AS refunds
  FROM (SELECT DISTINCT store_id, created_at FROM r) t
  JOIN r ON r.store_id = t.store_id AND r.created_at <= t.created_at AND r.created_at > t.created_at - INTERVAL 24 HOUR
  GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total DESC, instant) AS place FROM spans)
SELECT s.store_id, coalesce(total, 0) AS peak_amount, instant AS peak_at, coalesce(refunds, 0) AS refunds
FROM (SELECT DISTINCT store_id FROM stores) s LEFT JOIN best b ON b.store_id = s.store_id AND place = 1
