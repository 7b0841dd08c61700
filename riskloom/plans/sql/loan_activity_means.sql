-- Loans and amount per active day and per active month, partner channels left out.
WITH l AS (
  SELECT DISTINCT loan_id, store_id, loan_at, amount FROM loans
  WHERE product_code NOT LIKE 'DDG%' AND loan_at <= TIMESTAMP '2024-09-30 00:00:00'
), agg AS (
  SELECT store_id, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS a,
    count(DISTINCT CAST(loan_at AS DATE)) AS days, count(DISTINCT date_trunc('month', loan_at)) AS months
  FROM l GROUP BY store_id
)
SELECT s.store_id, n / days AS daily_loans, a / days AS daily_amount, n / months AS monthly_loans,
  a / months AS monthly_amount
FROM (SELECT DISTINCT store_id FROM stores) s LEFT JOIN agg USING (store_id)
