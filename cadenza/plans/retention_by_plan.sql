-- Daily cohort retention, split by the plan held at the end of the cohort day.
WITH fact AS (
  SELECT CAST(strftime(CAST((listened_at AT TIME ZONE 'UTC') AS DATE), '%Y%m%d') AS INTEGER) AS date_id, user_id, track_id, artist_id, listened_at, duration_ms, completed, source
  FROM plays
  WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
    AND track_id IN (SELECT track_id FROM track_meta) AND artist_id IN (SELECT artist_id FROM artist_snapshots)),
a AS (SELECT DISTINCT user_id, date_id FROM fact),
c AS (SELECT user_id, strptime(CAST(min(date_id) AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact GROUP BY user_id),
p AS (SELECT c.user_id, c.day, coalesce((
        SELECT e.plan_type FROM subscription_events e
        WHERE e.user_id = c.user_id AND e.plan_type IS NOT NULL AND CAST((e.event_at AT TIME ZONE 'UTC') AS DATE) <= c.day
        ORDER BY e.event_at DESC, e.plan_type DESC LIMIT 1), 'free') AS plan_type FROM c),
s AS (SELECT day, plan_type, count(*) AS cohort_size FROM p GROUP BY ALL),
r AS (SELECT p.day, p.plan_type, strptime(CAST(a.date_id AS VARCHAR), '%Y%m%d')::DATE - p.day AS days_since_first, count(*) AS retained_users
      FROM a JOIN p USING (user_id) GROUP BY ALL)
SELECT CAST(strftime(r.day, '%Y%m%d') AS INTEGER) AS cohort_date_id, plan_type, CAST(days_since_first AS INTEGER) AS days_since_first, retained_users, cohort_size,
       CAST(round(CAST(retained_users AS DECIMAL(20,0)) * 100 / cohort_size, 2) AS DOUBLE) AS retention_rate
FROM r JOIN s USING (day, plan_type) WHERE days_since_first BETWEEN 0 AND 30
