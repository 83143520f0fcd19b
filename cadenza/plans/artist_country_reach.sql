-- Distinct listeners and plays per artist, UTC month and country, after dropping redelivered plays.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1)
SELECT artist_id, CAST(year((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS year, CAST(month((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS month,
       country_code, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM kept GROUP BY ALL
