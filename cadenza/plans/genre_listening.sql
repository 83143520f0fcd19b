-- Monthly listeners, plays, completion and hours per genre of a track's first catalogue row.
WITH fact AS (
  SELECT CAST(strftime(CAST((listened_at AT TIME ZONE 'UTC') AS DATE), '%Y%m%d') AS INTEGER) AS date_id, user_id, track_id, artist_id, listened_at, duration_ms, completed, source
  FROM plays
  WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
    AND track_id IN (SELECT track_id FROM track_meta) AND artist_id IN (SELECT artist_id FROM artist_snapshots)),
g AS (SELECT track_id, arg_min(coalesce(track_genre, ''), row_index) AS track_genre FROM catalog_tracks GROUP BY track_id)
SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST(date_id // 100 % 100 AS INTEGER) AS month, track_genre,
       count(DISTINCT user_id) AS listeners, count(*) AS plays,
       CAST(round(CAST(count(*) FILTER (completed) AS DECIMAL(20,0)) * 100 / count(*), 2) AS DOUBLE) AS completion_rate,
       CAST(sum(CAST(duration_ms AS BIGINT)) AS DOUBLE) / 3600000.0 AS hours
FROM fact JOIN g USING (track_id)
WHERE track_genre NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') GROUP BY ALL
