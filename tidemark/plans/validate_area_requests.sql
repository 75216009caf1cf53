-- Box request checks: instant, default tier and the first error.
WITH r AS (
  SELECT request_id, coalesce(resolution, '2km') AS resolution, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(time) = 10 THEN time || ' 00:00:00+00:00' WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ) END AS time_utc FROM area_requests
)
SELECT request_id, time_utc, resolution,
       CASE WHEN time_utc IS NULL THEN 'bad_time'
            WHEN resolution NOT IN ('500m', '1km', '2km', '6km') THEN 'unknown_resolution' END AS error
FROM r
