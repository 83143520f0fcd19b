-- Plays a full backfill leaves out of the fact, by the first failing reason.
WITH r AS (
  SELECT CASE
           WHEN NOT (CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31') THEN 'outside_load_range'
           WHEN track_id NOT IN (SELECT track_id FROM track_meta) THEN 'unknown_track'
           WHEN artist_id NOT IN (SELECT artist_id FROM artist_snapshots) THEN 'unknown_artist'
         END AS reason
  FROM plays)
SELECT reason, count(*) AS plays FROM r WHERE reason IS NOT NULL GROUP BY reason
