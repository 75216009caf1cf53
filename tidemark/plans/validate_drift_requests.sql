-- Drift request checks: default horizon, then horizon and time errors.
WITH r AS (
  SELECT request_id, CAST(coalesce(hours, 24) AS INTEGER) AS hours, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(time) = 10 THEN time || ' 00:00:00+00:00' WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ) END AS time_utc FROM drift_requests
)
SELECT request_id, time_utc, hours,
       CASE WHEN hours < 1 OR hours > 120 THEN 'bad_hours' WHEN time_utc IS NULL THEN 'bad_time' END AS error
FROM r
