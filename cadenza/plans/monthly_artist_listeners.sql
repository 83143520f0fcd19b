-- Per month and artist of the play fact: distinct listeners.
WITH fact AS (
  SELECT CAST(strftime(CAST((listened_at AT TIME ZONE 'UTC') AS DATE), '%Y%m%d') AS INTEGER) AS date_id, user_id, track_id, artist_id, listened_at, duration_ms, completed, source
  FROM plays
  WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
    AND track_id IN (SELECT track_id FROM track_meta) AND artist_id IN (SELECT artist_id FROM artist_snapshots))
SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST(date_id // 100 % 100 AS INTEGER) AS month, artist_id, count(DISTINCT user_id) AS mau FROM fact GROUP BY ALL
