-- Consecutive logged chunks of a dataset further apart than one chunk.
WITH p AS (
  SELECT l.dataset, l.last_time AS prev_time,
         lead(l.last_time) OVER (PARTITION BY l.dataset ORDER BY l.last_time) AS next_time, c.chunk_hours
  FROM ingest_log l JOIN grid_catalog c ON c.dataset = l.dataset
)
SELECT dataset, prev_time, next_time, (epoch_us(next_time) - epoch_us(prev_time)) / 3600000000.0 AS gap_hours
FROM p WHERE next_time IS NOT NULL AND (epoch_us(next_time) - epoch_us(prev_time)) > chunk_hours * 3600000000
