-- Columns with text longer than allowed.
SELECT * FROM (
SELECT 'plays' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE length(user_id) > 64) AS BIGINT) AS bad_rows, CAST(max(length(user_id)) FILTER (WHERE length(user_id) > 64) AS INTEGER) AS max_length FROM plays
UNION ALL SELECT 'plays' AS table_name, 'track_id' AS column_name, CAST(count(*) FILTER (WHERE length(track_id) > 64) AS BIGINT) AS bad_rows, CAST(max(length(track_id)) FILTER (WHERE length(track_id) > 64) AS INTEGER) AS max_length FROM plays
UNION ALL SELECT 'plays' AS table_name, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE length(artist_id) > 64) AS BIGINT) AS bad_rows, CAST(max(length(artist_id)) FILTER (WHERE length(artist_id) > 64) AS INTEGER) AS max_length FROM plays
UNION ALL SELECT 'plays' AS table_name, 'source' AS column_name, CAST(count(*) FILTER (WHERE length(source) > 32) AS BIGINT) AS bad_rows, CAST(max(length(source)) FILTER (WHERE length(source) > 32) AS INTEGER) AS max_length FROM plays
UNION ALL SELECT 'plays' AS table_name, 'country_code' AS column_name, CAST(count(*) FILTER (WHERE length(country_code) > 2) AS BIGINT) AS bad_rows, CAST(max(length(country_code)) FILTER (WHERE length(country_code) > 2) AS INTEGER) AS max_length FROM plays
UNION ALL SELECT 'plays' AS table_name, 'device_type' AS column_name, CAST(count(*) FILTER (WHERE length(device_type) > 16) AS BIGINT) AS bad_rows, CAST(max(length(device_type)) FILTER (WHERE length(device_type) > 16) AS INTEGER) AS max_length FROM plays
UNION ALL SELECT 'track_meta' AS table_name, 'track_id' AS column_name, CAST(count(*) FILTER (WHERE length(track_id) > 64) AS BIGINT) AS bad_rows, CAST(max(length(track_id)) FILTER (WHERE length(track_id) > 64) AS INTEGER) AS max_length FROM track_meta
UNION ALL SELECT 'track_meta' AS table_name, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE length(artist_id) > 64) AS BIGINT) AS bad_rows, CAST(max(length(artist_id)) FILTER (WHERE length(artist_id) > 64) AS INTEGER) AS max_length FROM track_meta
UNION ALL SELECT 'track_meta' AS table_name, 'track_name' AS column_name, CAST(count(*) FILTER (WHERE length(track_name) > 512) AS BIGINT) AS bad_rows, CAST(max(length(track_name)) FILTER (WHERE length(track_name) > 512) AS INTEGER) AS max_length FROM track_meta
UNION ALL SELECT 'track_meta' AS table_name, 'album_name' AS column_name, CAST(count(*) FILTER (WHERE length(album_name) > 512) AS BIGINT) AS bad_rows, CAST(max(length(album_name)) FILTER (WHERE length(album_name) > 512) AS INTEGER) AS max_length FROM track_meta
UNION ALL SELECT 'artist_snapshots' AS table_name, 'artist_id' AS column_name, CAST(count(*) FILTER (WHERE length(artist_id) > 64) AS BIGINT) AS bad_rows, CAST(max(length(artist_id)) FILTER (WHERE length(artist_id) > 64) AS INTEGER) AS max_length FROM artist_snapshots
UNION ALL SELECT 'artist_snapshots' AS table_name, 'artist_name' AS column_name, CAST(count(*) FILTER (WHERE length(artist_name) > 256) AS BIGINT) AS bad_rows, CAST(max(length(artist_name)) FILTER (WHERE length(artist_name) > 256) AS INTEGER) AS max_length FROM artist_snapshots
UNION ALL SELECT 'subscription_events' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE length(user_id) > 64) AS BIGINT) AS bad_rows, CAST(max(length(user_id)) FILTER (WHERE length(user_id) > 64) AS INTEGER) AS max_length FROM subscription_events
UNION ALL SELECT 'subscription_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE length(event_type) > 32) AS BIGINT) AS bad_rows, CAST(max(length(event_type)) FILTER (WHERE length(event_type) > 32) AS INTEGER) AS max_length FROM subscription_events
UNION ALL SELECT 'subscription_events' AS table_name, 'plan_type' AS column_name, CAST(count(*) FILTER (WHERE length(plan_type) > 16) AS BIGINT) AS bad_rows, CAST(max(length(plan_type)) FILTER (WHERE length(plan_type) > 16) AS INTEGER) AS max_length FROM subscription_events
) WHERE bad_rows > 0
