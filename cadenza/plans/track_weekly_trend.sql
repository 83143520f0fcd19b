-- Weekly plays per track with the previous week's plays and the change.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
w AS (SELECT track_id, CAST(date_trunc('week', CAST((listened_at AT TIME ZONE 'UTC') AS DATE)) AS DATE) AS week_start, count(*) AS plays
      FROM kept WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31' GROUP BY ALL)
SELECT a.track_id, a.week_start, a.plays, coalesce(b.plays, 0) AS prev_week_plays, a.plays - coalesce(b.plays, 0) AS change
FROM w a LEFT JOIN w b ON a.track_id = b.track_id AND b.week_start = a.week_start - INTERVAL 7 DAY
