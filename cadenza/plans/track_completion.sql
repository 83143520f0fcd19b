-- Per track and credited artist name: plays, completed plays, rate, sound profile.
WITH RECURSIVE snaps AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY snapshot_date) AS i
          FROM (SELECT DISTINCT ON (artist_id, snapshot_date) * FROM (SELECT DISTINCT * FROM artist_snapshots) ORDER BY artist_id, snapshot_date)),
walk AS (
  SELECT artist_id, i, snapshot_date, followers AS f, popularity AS p, true AS opens FROM snaps WHERE i = 1
  UNION ALL
  SELECT s.artist_id, s.i, s.snapshot_date,
         CASE WHEN coalesce(s.followers <> w.f, false) OR coalesce(s.popularity <> w.p, false) THEN s.followers ELSE w.f END,
         CASE WHEN coalesce(s.followers <> w.f, false) OR coalesce(s.popularity <> w.p, false) THEN s.popularity ELSE w.p END,
         coalesce(s.followers <> w.f, false) OR coalesce(s.popularity <> w.p, false)
  FROM walk w JOIN snaps s ON s.artist_id = w.artist_id AND s.i = w.i + 1),
versions AS (
  SELECT s.artist_id, s.artist_name, s.followers, s.popularity, s.monthly_listeners, s.verified, s.snapshot_date AS valid_from,
         lead(s.snapshot_date) OVER (PARTITION BY s.artist_id ORDER BY s.snapshot_date) - INTERVAL 1 DAY AS valid_to_ts
  FROM walk w JOIN snaps s USING (artist_id, i) WHERE w.opens),
history AS (SELECT artist_id, artist_name, followers, popularity, monthly_listeners, verified, valid_from,
                   CAST(valid_to_ts AS DATE) AS valid_to, valid_to_ts IS NULL AS is_current FROM versions),
fact AS (
  SELECT CAST(strftime(CAST((listened_at AT TIME ZONE 'UTC') AS DATE), '%Y%m%d') AS INTEGER) AS date_id, user_id, track_id, artist_id, listened_at, duration_ms, completed, source
  FROM plays
  WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
    AND track_id IN (SELECT track_id FROM track_meta) AND artist_id IN (SELECT artist_id FROM artist_snapshots)),
t AS (SELECT * FROM track_meta QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC) = 1)
SELECT f.track_id, t.track_name, h.artist_name, t.release_date, count(*) AS total_streams,
       CAST(count(*) FILTER (WHERE f.completed) AS BIGINT) AS completed_streams,
       CAST(round(CAST(count(*) FILTER (WHERE f.completed) AS DECIMAL(20,0)) * 100 / count(*), 2) AS DOUBLE) AS completion_rate,
       avg(CAST(t.danceability AS DOUBLE)) AS avg_danceability, avg(CAST(t.energy AS DOUBLE)) AS avg_energy
FROM fact f LEFT JOIN history h ON h.artist_id = f.artist_id AND h.is_current LEFT JOIN t ON t.track_id = f.track_id
GROUP BY f.track_id, t.track_name, h.artist_name, t.release_date
