-- Distinct hours with a reading per cell and UTC day.
SELECT resolution, lat, lon, CAST(timezone('UTC', time) AS DATE) AS day,
       count(DISTINCT date_trunc('hour', timezone('UTC', time))) AS hours
FROM current_obs GROUP BY 1, 2, 3, 4
