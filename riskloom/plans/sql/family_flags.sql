-- Payment family: visible success payment or settled refund; credit family: visible application or loan.
WITH p AS (
  SELECT store_id FROM payments WHERE status = 'S' AND created_at <= TIMESTAMP '2024-09-30 00:00:00'
  UNION SELECT store_id FROM refunds WHERE status = 'S' AND updated_at <= TIMESTAMP '2024-09-30 00:00:00'
), c AS (
  SELECT store_id FROM applications WHERE product_code <> '1' AND applied_at <= TIMESTAMP '2024-09-30 00:00:00'
  UNION SELECT store_id FROM loans WHERE product_code <> '1' AND loan_at <= TIMESTAMP '2024-09-30 00:00:00'
), f AS (
  SELECT s.store_id,
    CAST(CASE WHEN s.store_id IN (SELECT store_id FROM p) THEN 1 ELSE 0 END AS INTEGER) AS payment_family,
    CAST(CASE WHEN s.store_id IN (SELECT store_id FROM c) THEN 1 ELSE 0 END AS INTEGER) AS credit_family
  FROM (SELECT DISTINCT store_id FROM stores) s
)
SELECT store_id, payment_family, credit_family,
  CAST(15 + 102 * payment_family + 174 * credit_family AS INTEGER) AS field_count
FROM f
