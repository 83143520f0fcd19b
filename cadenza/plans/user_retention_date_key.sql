-- Cohort retention with offsets as differences of yyyymmdd numbers.
WITH fact AS (
  SELECT CAST(strftime(CAST((listened_at AT TIME ZONE 'UTC') AS DATE), '%Y%m%d') AS INTEGER) AS date_id, user_id, track_id, artist_id, listened_at, duration_ms, completed, source
  FROM plays
  WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
    AND track_id IN (SELECT track_id FROM track_meta) AND artist_id IN (SELECT artist_id FROM artist_snapshots)),
a AS (SELECT DISTINCT user_id, date_id FROM fact),
c AS (SELECT user_id, min(date_id) AS cohort_date_id FROM fact GROUP BY user_id),
s AS (SELECT cohort_date_id, count(*) AS cohort_size FROM c GROUP BY ALL),
r AS (SELECT c.cohort_date_id, a.date_id - c.cohort_date_id AS days_since_first, count(*) AS retained_users FROM a JOIN c USING (user_id) GROUP BY ALL)
SELECT r.cohort_date_id, CAST(r.days_since_first AS INTEGER) AS days_since_first, r.retained_users, s.cohort_size, CAST(round(CAST(r.retained_users AS DECIMAL(20,0)) * 100 / s.cohort_size, 2) AS DOUBLE) AS retention_rate
FROM r JOIN s USING (cohort_date_id) WHERE r.days_since_first BETWEEN 0 AND 30
