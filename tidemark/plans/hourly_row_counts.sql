-- Stored rows and distinct cells per tier and hour.
SELECT resolution, timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS hour,
       count(*) AS rows, count(DISTINCT (lat, lon)) AS cells
FROM current_obs GROUP BY 1, 2
