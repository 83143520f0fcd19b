-- Per day: distinct listeners that day and over the seven days ending that day.
WITH a AS (SELECT DISTINCT user_id, CAST((listened_at AT TIME ZONE 'UTC') AS DATE) AS d FROM plays
           WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'),
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2024-01-07', DATE '2025-03-31', INTERVAL 1 DAY) t(x))
SELECT day,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.d = days.day) AS daily_listeners,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.d BETWEEN days.day - INTERVAL 6 DAY AND days.day) AS weekly_listeners
FROM days
