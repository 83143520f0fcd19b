-- Artists whose version each snapshot load opened, closed or kept current.
WITH RECURSIVE snaps AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY snapshot_date) AS i
          FROM (SELECT DISTINCT ON (artist_id, snapshot_date) * FROM (SELECT DISTINCT * FROM artist_snapshots) ORDER BY artist_id, snapshot_date)),
walk AS (
  SELECT artist_id, i, snapshot_date, followers AS f, popularity AS p, true AS opens FROM snaps WHERE i = 1
  UNION ALL
  SELECT s.artist_id, s.i, s.snapshot_date,
         CASE WHEN coalesce(s.followers <> w.f, false) OR coalesce(s.popularity <> w.p, false) THEN s.followers ELSE w.f END,
         CASE WHEN coalesce(s.followers <> w.f, false) OR coalesce(s.popularity <> w.p, false) THEN s.popularity ELSE w.p END,
         coalesce(s.followers <> w.f, false) OR coalesce(s.popularity <> w.p, false)
  FROM walk w JOIN snaps s ON s.artist_id = w.artist_id AND s.i = w.i + 1),
versions AS (
  SELECT s.artist_id, s.artist_name, s.followers, s.popularity, s.monthly_listeners, s.verified, s.snapshot_date AS valid_from,
         lead(s.snapshot_date) OVER (PARTITION BY s.artist_id ORDER BY s.snapshot_date) - INTERVAL 1 DAY AS valid_to_ts
  FROM walk w JOIN snaps s USING (artist_id, i) WHERE w.opens),
history AS (SELECT artist_id, artist_name, followers, popularity, monthly_listeners, verified, valid_from,
                   CAST(valid_to_ts AS DATE) AS valid_to, valid_to_ts IS NULL AS is_current FROM versions),
dates AS (SELECT DISTINCT snapshot_date FROM artist_snapshots)
SELECT d.snapshot_date,
       (SELECT count(*) FROM history h WHERE h.valid_from = d.snapshot_date) AS opened,
       (SELECT count(*) FROM history h WHERE h.valid_to = d.snapshot_date - 1) AS closed,
       (SELECT count(*) FROM history h WHERE h.valid_from < d.snapshot_date AND (h.valid_to IS NULL OR h.valid_to >= d.snapshot_date)) AS kept
FROM dates d
