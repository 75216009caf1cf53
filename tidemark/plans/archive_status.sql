-- Coverage per catalog tier: time bounds and stored rows (repeats included).
SELECT c.resolution, min(o.time) AS earliest, max(o.time) AS latest,
       count(o.time) AS total_rows, count(o.time) > 0 AS has_data
FROM grid_catalog c LEFT JOIN current_obs o ON o.resolution = c.resolution
GROUP BY c.resolution
