-- Finest tier and tier count for every hour of the archive.
WITH p AS (
  SELECT DISTINCT resolution, date_trunc('hour', timezone('UTC', time)) AS h FROM current_obs
), span AS (
  SELECT min(h) AS a, max(h) AS b FROM p
), hours AS (
  SELECT unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS h FROM span
), agg AS (
  SELECT h, min(CASE resolution WHEN '500m' THEN 0 WHEN '1km' THEN 1 WHEN '2km' THEN 2 WHEN '6km' THEN 3 END) AS r, count(*) AS n FROM p GROUP BY h
)
SELECT timezone('UTC', hours.h) AS hour,
       CASE agg.r WHEN 0 THEN '500m' WHEN 1 THEN '1km' WHEN 2 THEN '2km' WHEN 3 THEN '6km' END AS finest,
       CAST(coalesce(agg.n, 0) AS INTEGER) AS tiers_present
FROM hours LEFT JOIN agg USING (h)
