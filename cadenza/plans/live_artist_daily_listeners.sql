-- Distinct listeners and plays per UTC day and artist.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1)
SELECT CAST((listened_at AT TIME ZONE 'UTC') AS DATE) AS play_date, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays FROM kept GROUP BY ALL
