-- Rows and time span per tier and UTC date.
SELECT resolution, CAST(timezone('UTC', time) AS DATE) AS obs_date, count(*) AS rows,
       min(time) AS first_time, max(time) AS last_time
FROM current_obs GROUP BY 1, 2
