-- Missing values per column of applications (NULL, or NaN for floating columns).
WITH t AS (SELECT count(*) AS total FROM applications),
m AS (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE app_id IS NULL) AS app_id, count(*) FILTER (WHERE store_id IS NULL) AS store_id,
      count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE applied_at IS NULL) AS applied_at,
      count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE product_code IS NULL) AS product_code,
      count(*) FILTER (WHERE product_type IS NULL) AS product_type, count(*) FILTER (WHERE industry_l1 IS NULL) AS industry_l1,
      count(*) FILTER (WHERE industry_l2 IS NULL) AS industry_l2, count(*) FILTER (WHERE amount IS NULL) AS amount,
      count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE age IS NULL) AS age,
      count(*) FILTER (WHERE home_code IS NULL) AS home_code, count(*) FILTER (WHERE store_city_code IS NULL) AS store_city_code,
      count(*) FILTER (WHERE item IS NULL) AS item, count(*) FILTER (WHERE lat IS NULL OR isnan(lat)) AS lat,
      count(*) FILTER (WHERE lon IS NULL OR isnan(lon)) AS lon, count(*) FILTER (WHERE reject_type IS NULL) AS reject_type,
      count(*) FILTER (WHERE reject_reason IS NULL) AS reject_reason, count(*) FILTER (WHERE upload_status IS NULL) AS upload_status
    FROM applications
  ) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, CAST(missing AS BIGINT) AS missing, CAST(total - missing AS BIGINT) AS available,
  CAST(total AS BIGINT) AS total, (2000000 * missing + total) // (2 * total) / 10000.0::DOUBLE AS percent
FROM m, t
