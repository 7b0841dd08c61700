-- Per level-2 industry: stores, stores with inflow in (T-3m, T], and their mean inflow there.
WITH st AS (SELECT DISTINCT store_id, CASE WHEN nullif(industry_l2, '') IS NULL THEN NULL ELSE industry_l2 END AS grp FROM stores),
a AS (
  SELECT store_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS a FROM payments
  WHERE status = 'S' AND created_at <= TIMESTAMP '2024-09-30 00:00:00'
    AND created_at > DATE '2024-09-30' - INTERVAL 3 MONTH GROUP BY store_id
)
SELECT st.grp AS industry_l2, CAST(count(DISTINCT st.store_id) AS BIGINT) AS stores,
  CAST(count(DISTINCT a.store_id) AS BIGINT) AS active, avg(a.a) AS mean_inflow_3m
FROM st LEFT JOIN a USING (store_id) GROUP BY st.grp
