-- Current at each drift incident: nearest reading of the finest tier within 35 minutes, by brute force.
WITH q AS (
  SELECT request_id, lat, lon, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_cast(CASE WHEN length(time) = 10 THEN time || ' 00:00:00+00:00' WHEN regexp_matches(time, '(Z|[+-]\d{2}:\d{2})$') THEN time ELSE time || '+00:00' END AS TIMESTAMPTZ) END AS t FROM drift_requests
), tier AS (
  SELECT q.request_id, min(CASE o.resolution WHEN '500m' THEN 0 WHEN '1km' THEN 1 WHEN '2km' THEN 2 WHEN '6km' THEN 3 END) AS rnk
  FROM q JOIN current_obs o ON o.time BETWEEN q.t - INTERVAL 35 MINUTE AND q.t + INTERVAL 35 MINUTE
  GROUP BY q.request_id
), best AS (
  SELECT q.request_id, o.u, o.v, o.lat, o.lon, o.resolution
  FROM q JOIN tier USING (request_id) JOIN current_obs o
    ON CASE o.resolution WHEN '500m' THEN 0 WHEN '1km' THEN 1 WHEN '2km' THEN 2 WHEN '6km' THEN 3 END = tier.rnk
   AND o.time BETWEEN q.t - INTERVAL 35 MINUTE AND q.t + INTERVAL 35 MINUTE
  QUALIFY row_number() OVER (PARTITION BY q.request_id
    ORDER BY (o.lon::DOUBLE - q.lon) ^ 2 + (o.lat::DOUBLE - q.lat) ^ 2, abs(epoch_us(o.time) - epoch_us(q.t)), o.time, o.lat, o.lon, o.u, o.v) = 1
)
SELECT q.request_id,
       coalesce(CAST(CAST(b.u AS VARCHAR) AS DOUBLE), 0.0) AS u,
       coalesce(CAST(CAST(b.v AS VARCHAR) AS DOUBLE), 0.0) AS v,
       b.resolution,
       coalesce(CAST(CAST(b.lat AS VARCHAR) AS DOUBLE), q.lat) AS data_lat,
       coalesce(CAST(CAST(b.lon AS VARCHAR) AS DOUBLE), q.lon) AS data_lon,
       b.request_id IS NULL AS no_data
FROM q LEFT JOIN best b USING (request_id)
WHERE q.t IS NOT NULL
