-- Padded viewport readings at each of the 24 most recent archive hours, by brute force.
WITH latest AS (
  SELECT max(date_trunc('hour', timezone('UTC', time))) AS l FROM current_obs
), frames AS (
  SELECT timezone('UTC', unnest(generate_series(l - INTERVAL 23 HOUR, l, INTERVAL 1 HOUR))) AS f
  FROM latest WHERE l IS NOT NULL
), q AS (
  SELECT request_id,
         CAST(printf('%.3f', south - 0.5) AS DOUBLE) AS south, CAST(printf('%.3f', north + 0.5) AS DOUBLE) AS north,
         CAST(printf('%.3f', west - 0.5) AS DOUBLE) AS west, CAST(printf('%.3f', east + 0.5) AS DOUBLE) AS east,
         coalesce(resolution, '2km') AS tier, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(time) = 10 THEN time || ' 00:00:00+00:00' WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ) END AS t
  FROM area_requests
), v AS (
  SELECT * FROM q WHERE t IS NOT NULL AND tier IN ('500m', '1km', '2km', '6km')
), hits AS (
  SELECT v.request_id, frames.f AS frame_hour, o.time, o.lat, o.lon, o.u, o.v, o.resolution
  FROM v CROSS JOIN frames JOIN current_obs o
    ON o.resolution = v.tier AND o.time BETWEEN frames.f - INTERVAL 30 MINUTE AND frames.f + INTERVAL 30 MINUTE
   AND o.lat::DOUBLE BETWEEN v.south AND v.north AND o.lon::DOUBLE BETWEEN v.west AND v.east
  QUALIFY row_number() OVER (PARTITION BY v.request_id, frames.f ORDER BY o.time, o.lat, o.lon, o.u, o.v) <= 10000
), shaped AS (
  SELECT request_id, frame_hour, time, resolution,
         CAST(CAST(lat AS VARCHAR) AS DOUBLE) AS la, CAST(CAST(lon AS VARCHAR) AS DOUBLE) AS lo,
         CAST(CAST(u AS VARCHAR) AS DOUBLE) AS uu, CAST(CAST(v AS VARCHAR) AS DOUBLE) AS vv
  FROM hits
)
SELECT request_id, frame_hour, time,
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
