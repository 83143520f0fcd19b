-- Each listener's first play day and that cohort's size.
WITH fact AS (
  SELECT CAST(strftime(CAST((listened_at AT TIME ZONE 'UTC') AS DATE), '%Y%m%d') AS INTEGER) AS date_id, user_id, track_id, artist_id, listened_at, duration_ms, completed, source
  FROM plays
  WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
    AND track_id IN (SELECT track_id FROM track_meta) AND artist_id IN (SELECT artist_id FROM artist_snapshots)),
c AS (SELECT user_id, min(date_id) AS cohort_date_id FROM fact GROUP BY user_id)
SELECT user_id, cohort_date_id, count(*) OVER (PARTITION BY cohort_date_id) AS cohort_size FROM c
