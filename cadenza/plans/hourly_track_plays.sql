-- Plays and listeners per track and UTC hour.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1)
SELECT date_trunc('hour', (listened_at AT TIME ZONE 'UTC')) AS window_start, track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM kept GROUP BY ALL
