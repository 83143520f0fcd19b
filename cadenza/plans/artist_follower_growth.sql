-- Change between consecutive snapshots of each artist.
WITH s AS (SELECT DISTINCT ON (artist_id, snapshot_date) * FROM artist_snapshots ORDER BY artist_id, snapshot_date),
l AS (SELECT artist_id, snapshot_date, lag(snapshot_date) OVER w AS prev_snapshot_date, followers, followers - lag(followers) OVER w AS follower_change,
             popularity, CAST(popularity AS INTEGER) - CAST(lag(popularity) OVER w AS INTEGER) AS popularity_change
      FROM s WINDOW w AS (PARTITION BY artist_id ORDER BY snapshot_date))
SELECT * FROM l WHERE prev_snapshot_date IS NOT NULL
