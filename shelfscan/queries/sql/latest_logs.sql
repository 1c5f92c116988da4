-- What the stream of newest logs comes to.
SELECT DISTINCT ON (store_planogram_id) store_planogram_id, id AS log_id, scan_created_date, log_data,
       count(*) OVER (PARTITION BY store_planogram_id) AS log_count
FROM majority_logs WHERE store_planogram_id IS NOT NULL
ORDER BY store_planogram_id, scan_created_date DESC NULLS FIRST, id DESC
