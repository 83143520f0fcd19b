-- Distinct subscription events in the calendar with their day key.
SELECT DISTINCT ON (user_id, event_type, event_at) CAST(strftime(CAST((event_at AT TIME ZONE 'UTC') AS DATE), '%Y%m%d') AS INTEGER) AS date_id, user_id, event_type, plan_type, event_at
FROM subscription_events WHERE CAST((event_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
