-- Play identities carried by two or more raw rows.
SELECT user_id, track_id, listened_at, count(*) AS copies, min(stream_id) AS first_stream_id, max(loaded_at) AS last_loaded_at
FROM plays GROUP BY user_id, track_id, listened_at HAVING count(*) >= 2
