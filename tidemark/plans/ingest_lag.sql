-- Load delay per dataset and UTC day of the data, in hours.
SELECT dataset, CAST(timezone('UTC', last_time) AS DATE) AS day, count(*) AS chunks,
       min(epoch_us(ingested_at) - epoch_us(last_time)) / 3600000000.0 AS min_lag_hours,
       CAST(sum(epoch_us(ingested_at) - epoch_us(last_time)) AS DOUBLE) / count(*) / 3600000000.0 AS mean_lag_hours,
       max(epoch_us(ingested_at) - epoch_us(last_time)) / 3600000000.0 AS max_lag_hours
FROM ingest_log GROUP BY 1, 2
