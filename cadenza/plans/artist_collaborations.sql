-- Pairs of artists credited on common catalogue tracks.
WITH first AS (SELECT * FROM catalog_tracks QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_index) = 1),
tracks AS (
  SELECT track_id, artists, regexp_replace(popularity, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS popularity FROM first
  WHERE artists NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A') AND track_name NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>', '#N/A')),
credits AS (
  SELECT DISTINCT track_id, trim(regexp_replace(name, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '''"[]') AS name,
         CASE WHEN regexp_matches(popularity, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN trunc(CAST(popularity AS DOUBLE)) ELSE 0 END AS popularity
  FROM (SELECT track_id, popularity, unnest(string_split_regex(artists, '[;,]')) AS name FROM tracks))
SELECT a.name AS artist_a, b.name AS artist_b, count(*) AS tracks, avg(a.popularity) AS avg_popularity
FROM credits a JOIN credits b ON a.track_id = b.track_id AND a.name < b.name
WHERE a.name <> '' AND b.name <> '' GROUP BY ALL
