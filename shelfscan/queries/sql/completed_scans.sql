SELECT id AS scan_id, store_id, created_at, status, has_report,
       row_number() OVER (ORDER BY created_at DESC, id DESC) AS position
FROM scans
WHERE status = 'done' AND has_report AND store_id = 8 AND created_at::DATE BETWEEN '2025-08-01' AND '2025-08-31'
