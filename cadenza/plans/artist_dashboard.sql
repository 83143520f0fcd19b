-- Per catalogue artist: sound profile and chart streams, with plays, completion and DAU/MAU of their tracks.
WITH cat_first AS (SELECT * FROM catalog_tracks QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_index) = 1),
cat_clean AS (SELECT row_index, CASE WHEN track_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE track_id END AS track_id, CASE WHEN artists IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE artists END AS artists, CASE WHEN album_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE album_name END AS album_name, CASE WHEN track_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE track_name END AS track_name, CASE WHEN popularity IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE popularity END AS popularity, CASE WHEN duration_ms IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE duration_ms END AS duration_ms, CASE WHEN explicit IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE explicit END AS explicit, CASE WHEN danceability IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE danceability END AS danceability, CASE WHEN energy IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE energy END AS energy, CASE WHEN loudness IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE loudness END AS loudness, CASE WHEN speechiness IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE speechiness END AS speechiness, CASE WHEN acousticness IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE acousticness END AS acousticness, CASE WHEN instrumentalness IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE instrumentalness END AS instrumentalness, CASE WHEN liveness IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE liveness END AS liveness, CASE WHEN valence IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE valence END AS valence, CASE WHEN tempo IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE tempo END AS tempo, CASE WHEN track_genre IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE track_genre END AS track_genre FROM cat_first),
cat_typed AS (
  SELECT track_id, artists, track_name, album_name, track_genre,
         coalesce(CAST(trunc(CASE WHEN regexp_matches(regexp_replace(popularity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(popularity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS INTEGER), 0) AS popularity,
         CASE WHEN regexp_matches(regexp_replace(duration_ms, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(duration_ms, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END / 60000.0 AS duration_min,
         CASE WHEN lower(explicit) = 'true' THEN true WHEN lower(explicit) = 'false' THEN false ELSE true END AS explicit,
         CASE WHEN regexp_matches(regexp_replace(danceability, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(danceability, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS danceability, CASE WHEN regexp_matches(regexp_replace(energy, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(energy, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS energy, CASE WHEN regexp_matches(regexp_replace(loudness, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(loudness, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS loudness, CASE WHEN regexp_matches(regexp_replace(speechiness, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(speechiness, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS speechiness, CASE WHEN regexp_matches(regexp_replace(acousticness, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(acousticness, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS acousticness, CASE WHEN regexp_matches(regexp_replace(valence, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(valence, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS valence, CASE WHEN regexp_matches(regexp_replace(tempo, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(tempo, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS tempo
  FROM cat_clean WHERE artists IS NOT NULL AND track_name IS NOT NULL),
prepared_catalogue AS (
  SELECT track_id, trim(regexp_replace(regexp_extract(artists, '^[^;,]*'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '''"[]') AS primary_artist, track_name, album_name, popularity, duration_min, explicit,
         danceability, energy, loudness, speechiness, acousticness, valence, tempo, track_genre
  FROM cat_typed
  WHERE coalesce(lower(track_genre) IN (SELECT lower(term) FROM watch_terms WHERE kind = 'genre'), false)
     OR EXISTS (SELECT 1 FROM watch_terms w WHERE w.kind = 'artist' AND contains(lower(cat_typed.artists), lower(w.term)))),
chart_clean AS (SELECT row_index, CASE WHEN track IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE track END AS track, CASE WHEN album_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE album_name END AS album_name, CASE WHEN artist IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE artist END AS artist, CASE WHEN release_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE release_date END AS release_date, CASE WHEN isrc IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE isrc END AS isrc, CASE WHEN all_time_rank IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE all_time_rank END AS all_time_rank, CASE WHEN streams IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE streams END AS streams, CASE WHEN playlist_count IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE playlist_count END AS playlist_count, CASE WHEN youtube_views IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE youtube_views END AS youtube_views, CASE WHEN tiktok_likes IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE tiktok_likes END AS tiktok_likes, CASE WHEN released_year IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE released_year END AS released_year, CASE WHEN explicit_track IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE explicit_track END AS explicit_track FROM chart_songs),
prepared_chart AS (
  SELECT track AS track_name, trim(regexp_replace(regexp_extract(artist, '^[^;,]*'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '''"[]') AS primary_artist, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(replace(replace(streams, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(replace(replace(streams, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS streams, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(replace(replace(youtube_views, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(replace(replace(youtube_views, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS youtube_views,
         CAST(trunc(CASE WHEN regexp_matches(regexp_replace(replace(replace(tiktok_likes, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(replace(replace(tiktok_likes, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS tiktok_likes, release_date, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(released_year, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(released_year, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS INTEGER) AS released_year
  FROM chart_clean
  WHERE track IS NOT NULL
    AND EXISTS (SELECT 1 FROM watch_terms w WHERE w.kind = 'artist' AND contains(lower(chart_clean.artist), lower(w.term)))),
enriched AS (
  SELECT c.*, h.streams, h.release_date FROM prepared_catalogue c LEFT JOIN prepared_chart h
    ON regexp_replace(lower(c.track_name), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = regexp_replace(lower(h.track_name), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AND regexp_replace(lower(c.primary_artist), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = regexp_replace(lower(h.primary_artist), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')),
profile AS (SELECT primary_artist, count(track_name) AS track_count, CAST(round_even(sum(CAST(popularity AS DECIMAL(38,12))) / count(popularity), 3) AS DOUBLE) AS avg_popularity, CAST(round_even(sum(CAST(danceability AS DECIMAL(38,12))) / count(danceability), 3) AS DOUBLE) AS avg_danceability, CAST(round_even(sum(CAST(energy AS DECIMAL(38,12))) / count(energy), 3) AS DOUBLE) AS avg_energy, CAST(round_even(sum(CAST(valence AS DECIMAL(38,12))) / count(valence), 3) AS DOUBLE) AS avg_valence, CAST(round_even(sum(CAST(tempo AS DECIMAL(38,12))) / count(tempo), 3) AS DOUBLE) AS avg_tempo, CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams FROM enriched GROUP BY primary_artist),
fact AS (
  SELECT c.primary_artist, CAST((listened_at AT TIME ZONE 'UTC') AS DATE) AS day, user_id, completed
  FROM plays JOIN prepared_catalogue c USING (track_id)
  WHERE CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
    AND track_id IN (SELECT track_id FROM track_meta) AND plays.artist_id IN (SELECT artist_id FROM artist_snapshots)),
totals AS (SELECT primary_artist, count(*) AS plays, count(*) FILTER (completed) * 100 / count(*) AS completion_rate FROM fact GROUP BY ALL),
daily AS (SELECT primary_artist, day, count(DISTINCT user_id) AS dau FROM fact GROUP BY ALL),
monthly AS (SELECT primary_artist, date_trunc('month', day) AS month, count(DISTINCT user_id) AS mau FROM fact GROUP BY ALL),
ratios AS (
  SELECT d.primary_artist, avg(dau * 100 / mau) AS dau_mau_ratio
  FROM daily d JOIN monthly m ON m.primary_artist = d.primary_artist AND m.month = date_trunc('month', d.day) GROUP BY ALL)
SELECT primary_artist, avg_popularity, total_streams, avg_danceability, avg_energy, avg_valence, avg_tempo,
       coalesce(plays, 0) AS plays, completion_rate, dau_mau_ratio
FROM profile LEFT JOIN totals USING (primary_artist) LEFT JOIN ratios USING (primary_artist)
