-- Monthly listeners, plays and artists per watched artist term.
WITH latest AS (SELECT * FROM (SELECT DISTINCT * FROM artist_snapshots) QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY snapshot_date DESC) = 1),
m AS (SELECT l.artist_id, w.term FROM latest l JOIN watch_terms w ON w.kind = 'artist' AND contains(lower(l.artist_name), lower(w.term))),
kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1)
SELECT m.term, CAST(year((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS year, CAST(month((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS month, count(DISTINCT k.user_id) AS listeners, count(*) AS plays, count(DISTINCT k.artist_id) AS artists
FROM kept k JOIN m ON m.artist_id = k.artist_id GROUP BY ALL
