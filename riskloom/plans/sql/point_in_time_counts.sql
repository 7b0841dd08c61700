-- Rows visible per source and store at T, without status or product filters.
SELECT s.store_id,
  CAST((SELECT count(*) FROM payments x WHERE x.store_id = s.store_id AND x.created_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS payments,
  CAST((SELECT count(*) FROM refunds x WHERE x.store_id = s.store_id AND x.updated_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS refunds,
  CAST((SELECT count(*) FROM applications x WHERE x.store_id = s.store_id AND x.applied_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS applications,
  CAST((SELECT count(*) FROM loans x WHERE x.store_id = s.store_id AND x.loan_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS loans,
  CAST((SELECT count(*) FROM freezes x WHERE x.store_id = s.store_id AND x.frozen_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS freezes,
  CAST((SELECT count(*) FROM complaints x JOIN (SELECT DISTINCT app_id, store_id FROM applications) a USING (app_id)
        WHERE a.store_id = s.store_id AND x.created_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS complaints,
  CAST((SELECT count(*) FROM collections x WHERE x.store_id = s.store_id AND x.entered_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS collections,
  CAST((SELECT count(*) FROM investigations x WHERE x.store_id = s.store_id AND x.closed_at <= TIMESTAMP '2024-09-30') AS BIGINT) AS investigations
FROM (SELECT DISTINCT store_id FROM stores) s
