-- Each artist's three most played tracks, ties by track_id.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
c AS (SELECT artist_id, track_id, count(*) AS plays FROM kept GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY plays DESC, track_id) AS INTEGER) AS place FROM c)
SELECT artist_id, place, track_id, plays FROM r WHERE place <= 3
