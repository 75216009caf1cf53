-- Cells stored more than once for one tier and time.
SELECT resolution, time, lat, lon, count(*) AS copies, count(DISTINCT (u, v)) AS variants
FROM current_obs GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
