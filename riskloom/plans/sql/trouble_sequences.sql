-- Per fraud case the latest earlier freeze, and the latest complaint before that freeze.
WITH cases AS (
  SELECT DISTINCT case_id, store_id, closed_at FROM investigations
  WHERE product_group <> '1' AND (contains(finding, 'fraud') OR contains(finding, 'cash-out')) AND closed_at IS NOT NULL),
frozen AS (
  SELECT c.case_id, c.store_id, c.closed_at, max(f.frozen_at) AS frozen_at
  FROM cases c JOIN freezes f ON f.store_id = c.store_id AND f.frozen_at < c.closed_at
    AND (f.scope = 'store' OR (f.scope = 'order' AND f.product_group <> '1'))
  GROUP BY ALL),
complained AS (
  SELECT a.store_id, c.created_at FROM complaints c
  JOIN (SELECT DISTINCT app_id, store_id FROM applications
        WHERE product_type LIKE 'cardless%' OR product_type LIKE 'revolving%') a USING (app_id)
  WHERE c.app_id <> '\' AND (contains(c.type, 'fraud') OR contains(c.type, 'dispute') OR contains(c.type, 'student')))
SELECT f.case_id, f.store_id, max(c.created_at) AS complained_at, f.frozen_at, f.closed_at
FROM frozen f JOIN complained c ON c.store_id = f.store_id AND c.created_at < f.frozen_at
GROUP BY ALL HAVING max(c.created_at) >= f.closed_at - INTERVAL 1440 HOUR
