-- Listeners with no play in the last 30 days of the period.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
u AS (SELECT user_id, max(CAST((listened_at AT TIME ZONE 'UTC') AS DATE)) AS last_play_date, count(*) AS plays FROM kept
      WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31' GROUP BY user_id)
SELECT user_id, last_play_date, plays, CAST(DATE '2025-03-31' - last_play_date AS INTEGER) AS days_inactive
FROM u WHERE last_play_date <= DATE '2025-02-28'
