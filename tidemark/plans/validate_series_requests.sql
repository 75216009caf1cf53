-- Series request checks: both instants and the first error.
WITH r AS (
  SELECT request_id, resolution, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(start_time) = 10 THEN start_time || ' 00:00:00+00:00' WHEN regexp_matches(start_time, '(Z|[+-]\d{2}:\d{2})$') THEN start_time ELSE start_time || '+00:00' END AS TIMESTAMPTZ) END AS start_utc, CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(end_time) = 10 THEN end_time || ' 00:00:00+00:00' WHEN regexp_matches(end_time, '(Z|[+-]\d{2}:\d{2})$') THEN end_time ELSE end_time || '+00:00' END AS TIMESTAMPTZ) END AS end_utc
  FROM series_requests
)
SELECT request_id, start_utc, end_utc,
       CASE WHEN start_utc IS NULL OR end_utc IS NULL THEN 'bad_time'
            WHEN epoch_us(end_utc) - epoch_us(start_utc) > 720 * 3600000000 THEN 'range_too_long'
            WHEN resolution IS NOT NULL AND resolution NOT IN ('500m', '1km', '2km', '6km') THEN 'unknown_resolution'
       END AS error
FROM r
