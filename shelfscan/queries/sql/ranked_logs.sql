-- Each majority log with its entries, if they are an object, and whether it is its store planogram's newest.
SELECT *, CASE WHEN json_type(try_cast(log_data AS JSON)) = 'OBJECT' THEN log_data END AS entries,
       store_planogram_id IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY store_planogram_id ORDER BY scan_created_date DESC NULLS FIRST, id DESC) AS is_latest_log
FROM majority_logs
