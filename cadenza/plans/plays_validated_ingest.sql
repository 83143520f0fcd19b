-- Plays meeting the raw table's constraints.
SELECT * FROM plays WHERE stream_id IS NOT NULL AND user_id IS NOT NULL AND track_id IS NOT NULL AND artist_id IS NOT NULL AND listened_at IS NOT NULL AND coalesce(length(user_id) <= 64, true) AND coalesce(length(track_id) <= 64, true) AND coalesce(length(artist_id) <= 64, true) AND coalesce(length(source) <= 32, true) AND coalesce(length(country_code) <= 2, true) AND coalesce(length(device_type) <= 16, true) AND stream_id IN (SELECT stream_id FROM plays GROUP BY stream_id HAVING count(*) = 1)
