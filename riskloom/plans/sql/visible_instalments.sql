-- Schedules of visible loans (test product excluded) with the loan's store; finishes after T masked.
WITH l AS (
  SELECT DISTINCT loan_id, store_id FROM loans WHERE product_code <> '1' AND loan_at <= TIMESTAMP '2024-09-30 00:00:00'
)
SELECT l.store_id, i.loan_id, i.tenor, i.due_at,
  CASE WHEN CAST(i.finished_at AS DATE) <= DATE '2024-09-30' THEN i.finished_at END AS finished_at, i.principal
FROM instalments i JOIN l USING (loan_id)
