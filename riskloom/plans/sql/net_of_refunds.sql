-- Each visible successful payment with its order's settled refunds and the net amount.
WITH r AS (
  SELECT store_id, order_no, sum(amount) AS refunded FROM refunds
  WHERE status = 'S' AND updated_at <= TIMESTAMP '2024-09-30 00:00:00' GROUP BY store_id, order_no
)
SELECT p.order_no, p.store_id, p.created_at, p.amount,
  CAST(coalesce(r.refunded, 0) AS DECIMAL(28,2)) AS refunded,
  CAST(p.amount - coalesce(r.refunded, 0) AS DECIMAL(29,2)) AS net
FROM payments p LEFT JOIN r USING (store_id, order_no)
WHERE p.status = 'S' AND p.created_at <= TIMESTAMP '2024-09-30 00:00:00'
