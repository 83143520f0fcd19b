-- Per day: first-time listeners and returning listeners.
WITH a AS (SELECT DISTINCT user_id, CAST((listened_at AT TIME ZONE 'UTC') AS DATE) AS day FROM plays
           WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id)
SELECT day, CAST(count(*) FILTER (WHERE day = first_day) AS BIGINT) AS new_listeners,
       CAST(count(*) FILTER (WHERE day <> first_day) AS BIGINT) AS returning_listeners
FROM a JOIN f USING (user_id) GROUP BY day
