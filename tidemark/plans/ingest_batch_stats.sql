-- Per landed file with valid rows: latest valid time and valid row count.
WITH lines AS (
  SELECT g.*, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM grid_lines g
), checked AS (
  SELECT *, len(f) >= 5 AS n_ok,
         coalesce(regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                  AND try_strptime(f[1], '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) AS time_ok,
         coalesce(regexp_full_match(f[2], '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Ii]nf(inity)?|[Nn]a[Nn])') AND regexp_full_match(f[3], '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Ii]nf(inity)?|[Nn]a[Nn])')
                  AND regexp_full_match(f[4], '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Ii]nf(inity)?|[Nn]a[Nn])') AND regexp_full_match(f[5], '[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[Ii]nf(inity)?|[Nn]a[Nn])'), false) AS nums_ok
  FROM lines
), parsed AS (
  SELECT c.file_name, c.line_no, k.resolution, timezone('UTC', strptime(f[1], '%Y-%m-%dT%H:%M:%SZ')) AS time,
         CAST(f[2] AS DOUBLE) AS lat, CAST(f[3] AS DOUBLE) AS lon, CAST(f[4] AS DOUBLE) AS u, CAST(f[5] AS DOUBLE) AS v,
         c.dataset, c.landed_at
  FROM checked c JOIN grid_catalog k ON k.dataset = c.dataset
  WHERE n_ok AND time_ok AND nums_ok
), valid AS (
  SELECT * FROM parsed WHERE NOT isnan(u) AND NOT isnan(v)
)
SELECT file_name, max(dataset) AS dataset, max(time) AS last_time, count(*) AS rows_added
FROM valid GROUP BY file_name
