-- Point lookup where only readings within 0.1 degrees count, by brute force.
WITH q AS (
  SELECT request_id, lat, lon, resolution AS forced, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(time) = 10 THEN time || ' 00:00:00+00:00' WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ) END AS t FROM point_requests
), ok AS (
  SELECT * FROM q WHERE t IS NOT NULL AND (forced IS NULL OR forced IN ('500m', '1km', '2km', '6km'))
), best AS (
  SELECT q.request_id, o.time, o.lat, o.lon, o.u, o.v, o.resolution
  FROM ok q JOIN current_obs o
    ON o.time BETWEEN q.t - INTERVAL 1 HOUR AND q.t + INTERVAL 1 HOUR
   AND (q.forced IS NULL OR q.forced = o.resolution)
   AND (o.lon::DOUBLE - q.lon) ^ 2 + (o.lat::DOUBLE - q.lat) ^ 2 <= 0.1e0 * 0.1e0
  QUALIFY row_number() OVER (PARTITION BY q.request_id
    ORDER BY CASE o.resolution WHEN '500m' THEN 0 WHEN '1km' THEN 1 WHEN '2km' THEN 2 WHEN '6km' THEN 3 END, (o.lon::DOUBLE - q.lon) ^ 2 + (o.lat::DOUBLE - q.lat) ^ 2, abs(epoch_us(o.time) - epoch_us(q.t)),
             o.time, o.lat, o.lon, o.u, o.v) = 1
), shaped AS (
  SELECT request_id, time, resolution,
         CAST(CAST(lat AS VARCHAR) AS DOUBLE) AS la, CAST(CAST(lon AS VARCHAR) AS DOUBLE) AS lo,
         CAST(CAST(u AS VARCHAR) AS DOUBLE) AS uu, CAST(CAST(v AS VARCHAR) AS DOUBLE) AS vv
  FROM best
)
SELECT request_id, time,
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
