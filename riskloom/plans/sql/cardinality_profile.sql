-- Distinct non-NULL values per text column of applications, against all rows.
WITH t AS (SELECT count(*) AS n FROM applications),
d AS (
  UNPIVOT (
    SELECT count(DISTINCT app_id) AS app_id, count(DISTINCT store_id) AS store_id, count(DISTINCT customer_id) AS customer_id,
      count(DISTINCT product_code) AS product_code, count(DISTINCT product_type) AS product_type,
      count(DISTINCT industry_l1) AS industry_l1, count(DISTINCT industry_l2) AS industry_l2,
      count(DISTINCT home_code) AS home_code, count(DISTINCT store_city_code) AS store_city_code, count(DISTINCT item) AS item,
      count(DISTINCT reject_type) AS reject_type, count(DISTINCT reject_reason) AS reject_reason,
      count(DISTINCT upload_status) AS upload_status
    FROM applications
  ) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values
)
SELECT column_name, CAST(distinct_values AS BIGINT) AS distinct_values, CAST(n AS BIGINT) AS rows,
  distinct_values / n AS share, distinct_values / n < 0.05 AS categorical
FROM d, t
