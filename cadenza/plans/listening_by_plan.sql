-- Monthly listeners, plays and hours by the plan held at the moment of each play.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
p AS (SELECT * FROM kept WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'),
e AS (SELECT user_id, event_at, max(plan_type) AS plan_type FROM subscription_events WHERE plan_type IS NOT NULL GROUP BY ALL),
m AS (SELECT p.user_id, p.listened_at, p.duration_ms,
             coalesce((SELECT arg_max(e.plan_type, e.event_at) FROM e WHERE e.user_id = p.user_id AND e.event_at <= p.listened_at), 'free') AS plan_type
      FROM p)
SELECT CAST(year(listened_at AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(listened_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       plan_type, count(DISTINCT user_id) AS listeners, count(*) AS plays,
       coalesce(sum(CAST(duration_ms AS DOUBLE) / 3600000.0), 0.0) AS hours
FROM m GROUP BY ALL
