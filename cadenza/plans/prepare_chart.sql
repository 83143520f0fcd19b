-- Cleaned chart rows crediting a watched artist.
WITH chart_clean AS (SELECT row_index, CASE WHEN track IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE track END AS track, CASE WHEN album_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE album_name END AS album_name, CASE WHEN artist IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE artist END AS artist, CASE WHEN release_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE release_date END AS release_date, CASE WHEN isrc IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE isrc END AS isrc, CASE WHEN all_time_rank IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE all_time_rank END AS all_time_rank, CASE WHEN streams IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE streams END AS streams, CASE WHEN playlist_count IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE playlist_count END AS playlist_count, CASE WHEN youtube_views IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE youtube_views END AS youtube_views, CASE WHEN tiktok_likes IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE tiktok_likes END AS tiktok_likes, CASE WHEN released_year IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE released_year END AS released_year, CASE WHEN explicit_track IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') THEN NULL ELSE explicit_track END AS explicit_track FROM chart_songs),
prepared_chart AS (
  SELECT track AS track_name, trim(regexp_replace(regexp_extract(artist, '^[^;,]*'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '''"[]') AS primary_artist, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(replace(replace(streams, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(replace(replace(streams, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS streams, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(replace(replace(youtube_views, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(replace(replace(youtube_views, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS youtube_views,
         CAST(trunc(CASE WHEN regexp_matches(regexp_replace(replace(replace(tiktok_likes, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(replace(replace(tiktok_likes, ',', ''), '−', ''), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS tiktok_likes, release_date, CAST(trunc(CASE WHEN regexp_matches(regexp_replace(released_year, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(released_year, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) AS INTEGER) AS released_year
  FROM chart_clean
  WHERE track IS NOT NULL
    AND EXISTS (SELECT 1 FROM watch_terms w WHERE w.kind = 'artist' AND contains(lower(chart_clean.artist), lower(w.term))))
SELECT * FROM prepared_chart
