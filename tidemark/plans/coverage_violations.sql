-- Stored rows outside their tier's catalog coverage box, per tier and UTC day.
SELECT o.resolution, CAST(timezone('UTC', o.time) AS DATE) AS day, count(*) AS rows,
       min(o.lat) AS min_lat, max(o.lat) AS max_lat, min(o.lon) AS min_lon, max(o.lon) AS max_lon
FROM current_obs o JOIN grid_catalog c ON c.resolution = o.resolution
WHERE NOT (o.lat::DOUBLE BETWEEN c.south AND c.north AND o.lon::DOUBLE BETWEEN c.west AND c.east)
GROUP BY 1, 2
