-- Each user's events as consecutive periods.
WITH e AS (SELECT DISTINCT user_id, event_type, event_at, plan_type FROM subscription_events)
SELECT user_id, event_at AS valid_from, event_type, plan_type, lead(event_at) OVER (PARTITION BY user_id ORDER BY event_at, event_type, plan_type) AS valid_to FROM e
