-- Newest score row per application in both tables; ties by score_1, score_2, ... descending, NULL lowest.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY scored_at DESC, score_1 DESC NULLS LAST,
    score_2 DESC NULLS LAST, score_3 DESC NULLS LAST, score_4 DESC NULLS LAST, score_5 DESC NULLS LAST,
    score_6 DESC NULLS LAST, score_7 DESC NULLS LAST, score_8 DESC NULLS LAST) AS rn
  FROM scores
), apps AS (SELECT DISTINCT app_id, store_id, applied_at FROM applications)
SELECT r.app_id, a.store_id, a.applied_at, r.scored_at, r.score_1, r.score_2, r.score_3, r.score_4,
  r.score_5, r.score_6, r.score_7, r.score_8
FROM ranked r JOIN apps a USING (app_id) WHERE r.rn = 1
