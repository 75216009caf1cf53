-- Runs of empty hours between each tier's first and last hour.
WITH p AS (
  SELECT DISTINCT resolution, date_trunc('hour', timezone('UTC', time)) AS h FROM current_obs
), n AS (
  SELECT resolution, h, lead(h) OVER (PARTITION BY resolution ORDER BY h) AS nxt FROM p
)
SELECT resolution, timezone('UTC', h + INTERVAL 1 HOUR) AS gap_start, timezone('UTC', nxt - INTERVAL 1 HOUR) AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(h)) / 3600000000 - 1 AS BIGINT) AS hours
FROM n WHERE nxt > h + INTERVAL 1 HOUR
