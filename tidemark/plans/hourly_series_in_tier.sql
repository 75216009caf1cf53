-- Hourly series from the 1km tier for requests with valid times and range, by brute force.
WITH q AS (
  SELECT request_id, lat, lon, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(start_time) = 10 THEN start_time || ' 00:00:00+00:00' WHEN regexp_matches(start_time, '(Z|[+-]\d{2}:\d{2})$') THEN start_time ELSE start_time || '+00:00' END AS TIMESTAMPTZ) END AS s, CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(end_time) = 10 THEN end_time || ' 00:00:00+00:00' WHEN regexp_matches(end_time, '(Z|[+-]\d{2}:\d{2})$') THEN end_time ELSE end_time || '+00:00' END AS TIMESTAMPTZ) END AS e FROM series_requests
), ok AS (
  SELECT * FROM q WHERE s IS NOT NULL AND e IS NOT NULL AND epoch_us(e) - epoch_us(s) <= 720 * 3600000000 AND s <= e
), best AS (
  SELECT q.request_id, timezone('UTC', date_trunc('hour', timezone('UTC', o.time))) AS hour,
         o.time, o.lat, o.lon, o.u, o.v, o.resolution
  FROM ok q JOIN current_obs o ON o.resolution = '1km' AND o.time BETWEEN q.s AND q.e
  QUALIFY row_number() OVER (PARTITION BY q.request_id, date_trunc('hour', timezone('UTC', o.time))
    ORDER BY (o.lon::DOUBLE - q.lon) ^ 2 + (o.lat::DOUBLE - q.lat) ^ 2, o.time, o.lat, o.lon, o.u, o.v) = 1
), shaped AS (
  SELECT request_id, hour, time, resolution,
         CAST(CAST(lat AS VARCHAR) AS DOUBLE) AS la, CAST(CAST(lon AS VARCHAR) AS DOUBLE) AS lo,
         CAST(CAST(u AS VARCHAR) AS DOUBLE) AS uu, CAST(CAST(v AS VARCHAR) AS DOUBLE) AS vv
  FROM best
)
SELECT request_id, hour, time,
       CAST(printf('%.6f', la) AS DOUBLE) + 0.0 AS lat,
       CAST(printf('%.6f', lo) AS DOUBLE) + 0.0 AS lon,
       CAST(printf('%.4f', uu) AS DOUBLE) + 0.0 AS u_ms,
       CAST(printf('%.4f', vv) AS DOUBLE) + 0.0 AS v_ms,
       CAST(printf('%.4f', sqrt(uu * uu + vv * vv)) AS DOUBLE) + 0.0 AS speed_ms,
       CAST(printf('%.1f', CASE WHEN uu = 0 AND vv = 0 THEN 0.0
                                WHEN degrees(atan2(uu, vv)) < 0 THEN degrees(atan2(uu, vv)) + 360
                                ELSE degrees(atan2(uu, vv)) END) AS DOUBLE) + 0.0 AS direction_deg,
       resolution
FROM shaped
