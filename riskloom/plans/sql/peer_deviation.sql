-- 3-month amount variance minus the mean over level-2 industry peers (NULL and '' one group, -1 skipped).
WITH st AS (SELECT DISTINCT store_id, industry_l2 FROM stores),
p AS (
  SELECT store_id, created_at, amount FROM payments
  WHERE status = 'S' AND created_at <= TIMESTAMP '2024-09-30 00:00:00'
), v AS (
  SELECT store_id, var_pop(amount) FILTER (WHERE created_at >= DATE '2024-09-30' - INTERVAL 3 MONTH) AS v
  FROM p GROUP BY store_id
), sv AS (
  SELECT st.store_id, st.industry_l2, CASE WHEN nullif(st.industry_l2, '') IS NULL THEN NULL ELSE st.industry_l2 END AS grp,
    CAST(coalesce(v.v, -1) AS DOUBLE) AS variance_3m
  FROM st LEFT JOIN v USING (store_id)
), g AS (SELECT grp, avg(variance_3m) FILTER (WHERE variance_3m <> -1) AS m FROM sv GROUP BY grp)
SELECT sv.store_id, sv.industry_l2, sv.variance_3m,
  CASE WHEN sv.variance_3m = -1 OR g.m IS NULL THEN NULL ELSE sv.variance_3m - g.m END AS deviation
FROM sv LEFT JOIN g ON sv.grp IS NOT DISTINCT FROM g.grp
