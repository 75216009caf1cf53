-- Knots and compass labels for every answered point lookup (the lookup by brute force).
SELECT request_id,
       CAST(printf('%.2f', speed_ms * 1.944) AS DOUBLE) AS speed_kts,
       ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW']
         [CAST(((floor(direction_deg / 22.5 + 0.5) % 16) + 16) % 16 AS INTEGER) + 1] AS compass16,
       ['↑', '↗', '→', '↘', '↓', '↙', '←', '↖']
         [CAST(((floor(direction_deg / 45 + 0.5) % 8) + 8) % 8 AS INTEGER) + 1] AS arrow8
FROM (
-- Point lookup by brute force: every valid request against every observation
-- of its window.  Times parse only in the accepted ISO forms; the answering
-- tier is the finest with any row in [t - 1 h, t + 1 h]; the reading is that
-- tier's closest row (planar degrees), ties on time gap, time, lat, lon, u, v.
WITH req AS (
  SELECT request_id, lat, lon, resolution,
         CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?')
              THEN try_cast(CASE WHEN length(time) = 10 THEN time || ' 00:00:00+00:00' WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ) END AS t
  FROM point_requests
), chk AS (
  SELECT *, CASE WHEN t IS NULL THEN 'bad_time'
                 WHEN resolution IS NOT NULL AND resolution NOT IN ('500m', '1km', '2km', '6km')
                 THEN 'unknown_resolution' END AS error
  FROM req
), obs AS (
  SELECT *, CASE resolution WHEN '500m' THEN 0 WHEN '1km' THEN 1 WHEN '2km' THEN 2 ELSE 3 END AS rnk
  FROM current_obs
), tier AS (
  SELECT c.request_id, min(o.rnk) AS rnk
  FROM chk c JOIN obs o
    ON o.time BETWEEN c.t - INTERVAL 1 HOUR AND c.t + INTERVAL 1 HOUR
   AND (c.resolution IS NULL OR c.resolution = o.resolution)
  WHERE c.error IS NULL
  GROUP BY c.request_id
), best AS (
  SELECT c.request_id, o.time, o.lat, o.lon, o.u, o.v, o.resolution
  FROM chk c JOIN tier USING (request_id) JOIN obs o
    ON o.rnk = tier.rnk AND o.time BETWEEN c.t - INTERVAL 1 HOUR AND c.t + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (
    PARTITION BY c.request_id
    ORDER BY (o.lon::DOUBLE - c.lon) ^ 2 + (o.lat::DOUBLE - c.lat) ^ 2,
             abs(epoch_us(o.time) - epoch_us(c.t)), o.time, o.lat, o.lon, o.u, o.v) = 1
), shaped AS (
  SELECT request_id, time, resolution,
         CAST(CAST(lat AS VARCHAR) AS DOUBLE) AS la, CAST(CAST(lon AS VARCHAR) AS DOUBLE) AS lo,
         CAST(CAST(u AS VARCHAR) AS DOUBLE) AS uu, CAST(CAST(v AS VARCHAR) AS DOUBLE) AS vv
  FROM best
)
SELECT c.request_id,
       coalesce(c.error, CASE WHEN s.request_id IS NULL THEN 'not_found' ELSE 'ok' END) AS status,
       s.time,
       CAST(printf('%.6f', s.la) AS DOUBLE) + 0.0 AS lat,
       CAST(printf('%.6f', s.lo) AS DOUBLE) + 0.0 AS lon,
       CAST(printf('%.4f', s.uu) AS DOUBLE) + 0.0 AS u_ms,
       CAST(printf('%.4f', s.vv) AS DOUBLE) + 0.0 AS v_ms,
       CAST(printf('%.4f', sqrt(s.uu * s.uu + s.vv * s.vv)) AS DOUBLE) + 0.0 AS speed_ms,
       CAST(printf('%.1f', CASE WHEN s.uu = 0 AND s.vv = 0 THEN 0.0
                                WHEN degrees(atan2(s.uu, s.vv)) < 0 THEN degrees(atan2(s.uu, s.vv)) + 360
                                ELSE degrees(atan2(s.uu, s.vv)) END) AS DOUBLE) + 0.0 AS direction_deg,
       s.resolution
FROM chk c LEFT JOIN shaped s USING (request_id)
) pl
WHERE status = 'ok'
