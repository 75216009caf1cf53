-- Datasets whose newest logged data is more than 2 h and less than 168 h old at 2025-12-28 00:00 UTC.
WITH m AS (
  SELECT c.dataset, max(l.last_time) AS last_time
  FROM grid_catalog c JOIN ingest_log l ON l.dataset = c.dataset GROUP BY c.dataset
), a AS (
  SELECT dataset, last_time,
         (epoch_us(TIMESTAMPTZ '2025-12-28 00:00:00+00') - epoch_us(last_time)) / 3600000000.0 AS age
  FROM m
)
SELECT dataset, last_time, CAST(printf('%.1f', age) AS DOUBLE) AS age_hours,
       '• `' || dataset || '` — last data ' || strftime(timezone('UTC', last_time), '%Y-%m-%d %H:%M')
       || ' UTC (' || printf('%.1f', age) || 'h ago)' AS message
FROM a WHERE age > 2 AND age < 168
