-- Readings of each valid box's tier inside the box within half an hour, capped at 10,000, by brute force.
WITH q AS (
  SELECT request_id, south, north, west, east, coalesce(resolution, '2km') AS tier, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(time) = 10 THEN time || ' 00:00:00+00:00' WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ) END AS t
  FROM area_requests
), hits AS (
  SELECT q.request_id, o.time, o.lat, o.lon, o.u, o.v, o.resolution
  FROM q JOIN current_obs o
    ON o.resolution = q.tier AND o.time BETWEEN q.t - INTERVAL 30 MINUTE AND q.t + INTERVAL 30 MINUTE
   AND o.lat::DOUBLE BETWEEN q.south AND q.north AND o.lon::DOUBLE BETWEEN q.west AND q.east
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY o.time, o.lat, o.lon, o.u, o.v) <= 10000
), shaped AS (
  SELECT request_id, time, resolution,
         CAST(CAST(lat AS VARCHAR) AS DOUBLE) AS la, CAST(CAST(lon AS VARCHAR) AS DOUBLE) AS lo,
         CAST(CAST(u AS VARCHAR) AS DOUBLE) AS uu, CAST(CAST(v AS VARCHAR) AS DOUBLE) AS vv
  FROM hits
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
