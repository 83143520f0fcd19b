-- Child values with no parent row.
SELECT 'plays.track_id' AS reference, track_id AS value, count(*) AS child_rows FROM plays WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track_meta WHERE track_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'plays.artist_id', artist_id, count(*) FROM plays WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist_snapshots WHERE artist_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'track_meta.artist_id', artist_id, count(*) FROM track_meta WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist_snapshots WHERE artist_id IS NOT NULL) GROUP BY ALL
