-- yyyyMM keys with month end, next month, a year earlier and quarter end.
WITH m AS (SELECT DISTINCT month, CASE WHEN regexp_full_match(month, '\d{6}') THEN try_strptime(month, '%Y%m') END AS d FROM performance)
SELECT month, CAST(last_day(d) AS DATE) AS month_end, strftime(d + INTERVAL 1 MONTH, '%Y%m') AS next_month,
  strftime(d - INTERVAL 12 MONTH, '%Y%m') AS year_ago,
  CAST(last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH) AS DATE) AS quarter_end
FROM m
