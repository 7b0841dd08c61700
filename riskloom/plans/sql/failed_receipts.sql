-- Decided applications (any product type, test product excluded) with a failed receipt upload.
SELECT DISTINCT app_id, store_id, customer_id, applied_at FROM applications
WHERE status IN (130, 140, 160) AND product_code <> '1' AND upload_status IN ('4', '5')
