-- Per UTC load day and lag bucket: plays and the largest lag in whole seconds.
WITH l AS (SELECT CAST((loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_date,
                  epoch_us(loaded_at) - epoch_us(listened_at) AS lag_us FROM plays)
SELECT load_date,
       CASE WHEN lag_us < 0 THEN 'early' WHEN lag_us < 3600000000 THEN 'on_time'
            WHEN lag_us < 86400000000 THEN 'late' ELSE 'very_late' END AS lag_bucket,
       count(*) AS plays, max(CAST(trunc(lag_us / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM l GROUP BY ALL
