-- Logged versus archived rows per dataset and UTC day.
WITH logged AS (
  SELECT dataset, CAST(timezone('UTC', last_time) AS DATE) AS day, sum(rows_added) AS logged_rows
  FROM ingest_log GROUP BY 1, 2
), archived AS (
  SELECT c.dataset, CAST(timezone('UTC', o.time) AS DATE) AS day, count(*) AS archived_rows
  FROM current_obs o JOIN grid_catalog c ON c.resolution = o.resolution GROUP BY 1, 2
)
SELECT coalesce(l.dataset, a.dataset) AS dataset, coalesce(l.day, a.day) AS day,
       CAST(coalesce(l.logged_rows, 0) AS BIGINT) AS logged_rows, CAST(coalesce(a.archived_rows, 0) AS BIGINT) AS archived_rows,
       CAST(coalesce(a.archived_rows, 0) - coalesce(l.logged_rows, 0) AS BIGINT) AS difference
FROM logged l FULL OUTER JOIN archived a ON l.dataset = a.dataset AND l.day = a.day
WHERE coalesce(l.logged_rows, 0) <> 0 OR coalesce(a.archived_rows, 0) <> 0
