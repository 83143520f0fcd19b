-- Cleaned, selected catalogue tracks with their primary artist.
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
     OR EXISTS (SELECT 1 FROM watch_terms w WHERE w.kind = 'artist' AND contains(lower(cat_typed.artists), lower(w.term))))
SELECT * FROM prepared_catalogue
