-- The exposure at every instant at which a loan starts, from all loans open then.
WITH l AS (SELECT DISTINCT loan_id, store_id, loan_at, settled_at, coalesce(amount, 0) AS amount FROM loans WHERE product_code <> '1'),
at_start AS (
  SELECT t.store_id, t.instant, sum(amount) AS total, count(*) AS open_loans
  FROM (SELECT store_id, loan_at AS instant FROM l UNION SELECT store_id, settled_at FROM l WHERE settled_at > loan_at) t
  JOIN l ON l.store_id = t.store_id AND loan_at <= t.instant AND (settled_at IS NULL OR settled_at > t.instant)
  GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total DESC, instant) AS place FROM at_start WHERE total > 0)
SELECT s.store_id, coalesce(total, 0) AS peak_amount, instant AS peak_at, coalesce(open_loans, 0) AS open_loans
FROM (SELECT DISTINCT store_id FROM stores) s LEFT JOIN best b ON b.store_id = s.store_id AND place = 1
