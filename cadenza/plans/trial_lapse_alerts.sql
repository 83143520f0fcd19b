-- First trials without a premium start in the 30 days after them, as far as these have passed.
WITH t AS (SELECT user_id, min(event_at) AS trial_started_at FROM subscription_events WHERE event_type = 'trial_start' GROUP BY user_id)
SELECT user_id, trial_started_at, trial_started_at + INTERVAL 720 HOUR AS lapsed_at FROM t
WHERE trial_started_at + INTERVAL 720 HOUR < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM subscription_events e WHERE e.user_id = t.user_id AND e.event_type = 'premium_start'
                  AND e.event_at > t.trial_started_at AND e.event_at <= t.trial_started_at + INTERVAL 720 HOUR)
