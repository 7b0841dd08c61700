-- Gaps from due to finish time of each instalment row.
SELECT loan_id, tenor, due_at, finished_at,
  CAST(floor(datediff('microsecond', due_at, finished_at) / 86400000000.0) AS BIGINT) AS gap_days,
  CAST(12 * (year(finished_at) - year(due_at)) + month(finished_at) - month(due_at) AS INTEGER) AS gap_months,
  CAST(year(finished_at) - year(due_at) AS INTEGER) AS gap_years,
  CAST(ceil(floor(datediff('microsecond', due_at, finished_at) / 86400000000.0) / 365) AS BIGINT) AS gap_years_up,
  CAST(((floor(datediff('microsecond', due_at, finished_at) / 1000000.0) % 86400) + 86400) % 86400 AS BIGINT) AS gap_seconds
FROM instalments
