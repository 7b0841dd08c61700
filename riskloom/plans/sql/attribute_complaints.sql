-- Qualifying complaints joined to their in-scope application's store.
SELECT c.app_id, a.store_id, c.created_at, c.type
FROM complaints c
JOIN (SELECT DISTINCT app_id, store_id FROM applications
      WHERE product_type LIKE 'cardless%' OR product_type LIKE 'revolving%') a USING (app_id)
WHERE c.app_id <> '\' AND (contains(c.type, 'fraud') OR contains(c.type, 'dispute') OR contains(c.type, 'student'))
