-- Every score of the applicant before the application, ranked; the first one counts.
WITH a AS (SELECT DISTINCT app_id, store_id, customer_id, applied_at FROM applications),
s AS (SELECT a.customer_id, scores.* EXCLUDE (app_id) FROM scores JOIN a USING (app_id) WHERE a.customer_id IS NOT NULL),
ranked AS (
  SELECT a.app_id, s.*, row_number() OVER (PARTITION BY a.app_id ORDER BY scored_at DESC,
    score_1 DESC NULLS LAST, score_2 DESC NULLS LAST, score_3 DESC NULLS LAST, score_4 DESC NULLS LAST,
    score_5 DESC NULLS LAST, score_6 DESC NULLS LAST, score_7 DESC NULLS LAST, score_8 DESC NULLS LAST) AS place
  FROM a JOIN s ON s.customer_id = a.customer_id AND s.scored_at < a.applied_at)
SELECT a.app_id, a.store_id, a.applied_at, r.scored_at, score_1, score_2, score_3, score_4, score_5, score_6, score_7, score_8
FROM a LEFT JOIN ranked r ON r.app_id = a.app_id AND place = 1
