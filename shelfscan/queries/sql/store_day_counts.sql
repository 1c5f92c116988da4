-- What the stream of counts per store and day comes to.
SELECT store_id, created_at::DATE AS scan_day, count(*) AS scan_count,
       count(*) FILTER (status = 'done' AND has_report) AS completed_count,
       count(*) FILTER (status = 'error') AS error_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM scans GROUP BY ALL
