-- Key values found on two or more rows.
SELECT 'plays' AS table_name, CAST(stream_id AS VARCHAR) AS key_text, count(*) AS occurrences FROM plays GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'track_meta', track_id, count(*) FROM track_meta GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'artist_snapshots', artist_id || '|' || strftime(snapshot_date, '%Y-%m-%d'), count(*) FROM artist_snapshots GROUP BY ALL HAVING count(*) > 1
