-- NULL counts of the required columns.
SELECT 'plays' AS table_name, 'stream_id' AS column_name, CAST(count(*) FILTER (WHERE stream_id IS NULL) AS BIGINT) AS null_rows FROM plays
UNION ALL SELECT 'plays' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows FROM plays
UNION ALL SELECT 'plays' AS table_name, 'track_id' AS column_name, CAST(count(*) FILTER (WHERE track_id IS NULL) AS BIGINT) AS null_rows FROM plays
UNION ALL SELECT 'plays' AS table_name, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE artist_id IS NULL) AS BIGINT) AS null_rows FROM plays
UNION ALL SELECT 'plays' AS table_name, 'listened_at' AS column_name, CAST(count(*) FILTER (WHERE listened_at IS NULL) AS BIGINT) AS null_rows FROM plays
UNION ALL SELECT 'track_meta' AS table_name, 'track_id' AS column_name, CAST(count(*) FILTER (WHERE track_id IS NULL) AS BIGINT) AS null_rows FROM track_meta
UNION ALL SELECT 'track_meta' AS table_name, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE artist_id IS NULL) AS BIGINT) AS null_rows FROM track_meta
UNION ALL SELECT 'track_meta' AS table_name, 'track_name' AS column_name, CAST(count(*) FILTER (WHERE track_name IS NULL) AS BIGINT) AS null_rows FROM track_meta
UNION ALL SELECT 'artist_snapshots' AS table_name, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE artist_id IS NULL) AS BIGINT) AS null_rows FROM artist_snapshots
UNION ALL SELECT 'artist_snapshots' AS table_name, 'artist_name' AS column_name, CAST(count(*) FILTER (WHERE artist_name IS NULL) AS BIGINT) AS null_rows FROM artist_snapshots
UNION ALL SELECT 'subscription_events' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows FROM subscription_events
UNION ALL SELECT 'subscription_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS null_rows FROM subscription_events
UNION ALL SELECT 'subscription_events' AS table_name, 'event_at' AS column_name, CAST(count(*) FILTER (WHERE event_at IS NULL) AS BIGINT) AS null_rows FROM subscription_events
