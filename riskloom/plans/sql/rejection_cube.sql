-- Decided and rejected applications by industry, product and month with all subtotals.
WITH a AS (
  SELECT DISTINCT app_id, industry_l2, product_type, strftime(applied_at, '%Y-%m') AS month, status FROM applications
  WHERE status IN (130, 140, 160) AND product_code <> '1')
SELECT CAST(grouping(industry_l2, product_type, month) AS INT) AS level, industry_l2, product_type, month,
  count(*) AS decided, count(*) FILTER (status = 140) AS rejected, count(*) FILTER (status = 140) / count(*) AS rejection_rate
FROM a GROUP BY CUBE (industry_l2, product_type, month)
