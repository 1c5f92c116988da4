SELECT id AS source_scan_id, NULL::BIGINT AS target_scan_id, store_id, created_at,
       row_number() OVER (ORDER BY created_at DESC, id DESC) AS position
FROM scans WHERE store_id = 8 AND created_at::DATE = '2025-08-15'
