-- Completion rate by UTC hour of day and normalised source.
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
g AS (
  SELECT CAST(hour((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS hour,
         regexp_replace(lower(source), '^\s+|\s+$', '', 'g') AS source,
         count(*) AS plays, CAST(count(*) FILTER (WHERE completed) AS BIGINT) AS completed_plays
  FROM kept GROUP BY ALL)
SELECT *, CAST(round(CAST(completed_plays AS DECIMAL(20,0)) * 100 / plays, 2) AS DOUBLE) AS completion_rate FROM g
