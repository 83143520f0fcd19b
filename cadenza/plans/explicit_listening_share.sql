-- Per country and month: share of plays of explicit tracks (latest track delivery).
WITH kept AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY user_id, track_id, listened_at ORDER BY stream_id) = 1),
t AS (SELECT * FROM track_meta QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC) = 1),
g AS (SELECT country_code, CAST(year((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS year, CAST(month((listened_at AT TIME ZONE 'UTC')) AS INTEGER) AS month,
             count(*) AS plays, CAST(count(*) FILTER (WHERE t.explicit) AS BIGINT) AS explicit_plays
      FROM kept k JOIN t USING (track_id)
      WHERE t.explicit IS NOT NULL AND CAST((listened_at AT TIME ZONE 'UTC') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-03-31'
      GROUP BY ALL)
SELECT *, CAST(round(CAST(explicit_plays AS DECIMAL(20,0)) * 100 / plays, 2) AS DOUBLE) AS explicit_share FROM g
