-- Resume point per catalog dataset: its greatest logged chunk time.
SELECT c.dataset, max(l.last_time) AS last_time
FROM grid_catalog c LEFT JOIN ingest_log l ON l.dataset = c.dataset
GROUP BY c.dataset
