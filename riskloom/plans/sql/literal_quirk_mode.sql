WITH pay AS (SELECT * FROM payments WHERE status = 'S' AND created_at <= TIMESTAMP '2024-09-30'),
ref AS (SELECT * FROM refunds WHERE status = 'S' AND updated_at <= TIMESTAMP '2024-09-30'),
net AS (
  SELECT p.store_id, p.created_at AS t, p.amount - coalesce(r.amount, 0) AS net
  FROM pay p LEFT JOIN ref r ON r.store_id = p.store_id AND r.order_no = p.order_no),
sums AS (
  SELECT store_id,
    coalesce(sum(net) FILTER (t = TIMESTAMP '2024-09-01'), 0) AS month,
    coalesce(sum(net) FILTER (t = TIMESTAMP '2024-09-01' AND net % 10000 <> 0), 0) AS month_nr,
    coalesce(sum(net) FILTER (t > TIMESTAMP '2022-09-30'), 0) AS m24,
    coalesce(sum(net) FILTER (t > TIMESTAMP '2022-09-30' AND net % 10000 <> 0), 0) AS m24_nr,
    count(*) FILTER (t > TIMESTAMP '2022-09-30') AS n24,
    coalesce(sum(net) FILTER (t > TIMESTAMP '2023-09-30'), 0)::DOUBLE AS m12,
    count(*) FILTER (t > TIMESTAMP '2023-09-30') AS n12,
    coalesce(sum(net) FILTER (t > TIMESTAMP '2021-09-30' AND t <= TIMESTAMP '2023-09-30'), 0)::DOUBLE AS ago,
    count(*) FILTER (t > TIMESTAMP '2021-09-30' AND t <= TIMESTAMP '2023-09-30') AS n_ago,
    coalesce(sum(net) FILTER (t > TIMESTAMP '2024-03-30'), 0)::DOUBLE AS m6,
    count(*) FILTER (t > TIMESTAMP '2024-03-30') AS n6,
    coalesce(sum(net) FILTER (t > TIMESTAMP '2023-09-30' AND t <= TIMESTAMP '2024-06-30'), 0)::DOUBLE AS b,
    count(*) FILTER (t > TIMESTAMP '2023-09-30' AND t <= TIMESTAMP '2024-06-30') AS n_b
  FROM net GROUP BY store_id),
joined AS (
  SELECT s.store_id, v.* EXCLUDE (store_id), v.store_id IS NOT NULL AS paid,
    s.store_id IN (SELECT store_id FROM ref WHERE store_id IS NOT NULL) AS refunded
  FROM (SELECT DISTINCT store_id FROM stores) s LEFT JOIN sums v ON v.store_id = s.store_id)
SELECT store_id,
  CASE WHEN paid THEN month WHEN refunded THEN -1 END::DOUBLE AS inflow_month,
  CASE WHEN paid THEN month_nr WHEN refunded THEN -1 END::DOUBLE AS non_round_month,
  CASE WHEN paid THEN m24 WHEN refunded THEN -1 END::DOUBLE AS inflow_12m,
  CASE WHEN paid THEN m24_nr WHEN refunded THEN -1 END::DOUBLE AS non_round_12m,
  CASE WHEN paid AND n24 > 0 THEN NULL WHEN paid THEN 0 WHEN refunded THEN -1 END::DOUBLE AS inflow_24m,
  CASE WHEN paid AND n24 > 0 THEN NULL WHEN paid THEN 0 WHEN refunded THEN -1 END::DOUBLE AS non_round_24m,
  CASE WHEN n12 = 0 OR n_ago = 0 THEN NULL WHEN ago <> 0 THEN m12 / ago
    WHEN m12 <> 0 THEN 999999999 * sign(m12) END AS yoy_12m,
  CASE WHEN n6 = 0 OR n_b = 0 THEN NULL WHEN b <> 0 THEN (m6 - b) / b
    WHEN m6 <> 0 THEN 999999999 * sign(m6) END AS growth_6m
FROM joined
