SELECT store_id, created_at::DATE AS scan_day,
       row_number() OVER (store_day ORDER BY created_at DESC, id DESC) AS position,
       id AS scan_id, created_at, count(*) OVER store_day AS day_total
FROM scans WHERE store_id IS NOT NULL AND created_at IS NOT NULL
WINDOW store_day AS (PARTITION BY store_id, created_at::DATE)
QUALIFY position <= 10
