-- The 24 hourly slots ending at the newest observation, floored to the hour.
SELECT timezone('UTC', h) AS hour
FROM (SELECT max(date_trunc('hour', timezone('UTC', time))) AS l FROM current_obs) m,
     LATERAL (SELECT unnest(generate_series(m.l - INTERVAL 23 HOUR, m.l, INTERVAL 1 HOUR)) AS h)
WHERE m.l IS NOT NULL
