-- Each artist's latest snapshot row.
SELECT artist_id, artist_name, followers, popularity, monthly_listeners, verified, snapshot_date
FROM (SELECT DISTINCT * FROM artist_snapshots) QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY snapshot_date DESC) = 1
