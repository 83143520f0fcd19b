-- Per listener and UTC day: plays, distinct tracks, minutes and completed plays.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1)
SELECT user_id, CAST((listened_at AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       CAST(sum(coalesce(duration_ms, 0)) AS DOUBLE) / 60000.0 AS minutes,
       CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed_plays
FROM kept GROUP BY ALL
