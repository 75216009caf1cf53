-- Fetch windows still to load per dataset as of 2025-12-28 00:00 UTC (90-day backfill).
WITH marks AS (
  SELECT c.dataset, c.chunk_hours, max(l.last_time) AS mark
  FROM grid_catalog c LEFT JOIN ingest_log l ON l.dataset = c.dataset GROUP BY 1, 2
), starts AS (
  SELECT dataset, chunk_hours,
         coalesce(mark + INTERVAL 1 HOUR, TIMESTAMPTZ '2025-12-28 00:00:00+00' - INTERVAL 90 DAY) AS s
  FROM marks
), w AS (
  SELECT dataset, chunk_hours,
         unnest(generate_series(s, TIMESTAMPTZ '2025-12-28 00:00:00+00' - INTERVAL 1 MICROSECOND,
                                to_hours(chunk_hours))) AS window_start
  FROM starts WHERE s < TIMESTAMPTZ '2025-12-28 00:00:00+00'
)
SELECT dataset, window_start,
       least(window_start + to_hours(chunk_hours - 1), TIMESTAMPTZ '2025-12-28 00:00:00+00') AS window_end
FROM w
