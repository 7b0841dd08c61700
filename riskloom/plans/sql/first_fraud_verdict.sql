-- Each store's earliest concluded fraud or cash-out verdict, suspicion excluded.
SELECT store_id, min(CAST(concluded_at AS DATE)) AS as_of FROM investigations
WHERE (contains(verdict, 'fraud') OR contains(verdict, 'cash-out')) AND NOT contains(verdict, 'suspected')
  AND concluded_at IS NOT NULL
GROUP BY store_id
