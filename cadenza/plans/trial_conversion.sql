-- Per month of first trial: trial users and premium starts within 30 days.
WITH t AS (SELECT user_id, min(event_at) AS trial_at FROM subscription_events WHERE event_type = 'trial_start' GROUP BY user_id),
c AS (SELECT t.*, EXISTS (SELECT 1 FROM subscription_events e WHERE e.user_id = t.user_id AND e.event_type = 'premium_start' AND e.event_at > t.trial_at AND e.event_at <= t.trial_at + INTERVAL 720 HOUR) AS converted FROM t),
g AS (SELECT CAST(year(trial_at AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(trial_at AT TIME ZONE 'UTC') AS INTEGER) AS month, count(*) AS trial_users, CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted_users FROM c GROUP BY ALL)
SELECT *, CAST(round(CAST(converted_users AS DECIMAL(20,0)) * 100 / trial_users, 2) AS DOUBLE) AS conversion_rate FROM g
