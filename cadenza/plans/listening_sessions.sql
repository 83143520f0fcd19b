-- Sessions per listener separated by more than 30 minutes without a play start.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
o AS (SELECT *, lag(listened_at) OVER (PARTITION BY user_id ORDER BY listened_at) AS prev FROM kept),
f AS (SELECT *, CASE WHEN prev IS NULL OR listened_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM o),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY listened_at, opens DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(listened_at) AS session_start, max(listened_at) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks, CAST(sum(coalesce(duration_ms, 0)) AS BIGINT) AS listened_ms
FROM s GROUP BY user_id, sid
