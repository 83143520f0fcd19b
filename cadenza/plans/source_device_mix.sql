-- Monthly plays and completion by normalised source and device.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
g AS (
  SELECT CAST(year((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS year, CAST(month((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS month,
         regexp_replace(lower(source), '^\s+|\s+$', '', 'g') AS source,
         regexp_replace(lower(device_type), '^\s+|\s+$', '', 'g') AS device_type,
         count(*) AS plays, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed_plays
  FROM kept GROUP BY ALL)
SELECT *, CAST(round(CAST(completed_plays AS DECIMAL(20,0)) * 100 / plays, 2) AS DOUBLE) AS completion_rate FROM g
