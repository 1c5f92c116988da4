-- uses: active_reports, majority_log_entries
SELECT a.scan_id, a.store_planogram_id, e.log_id, e.map_by, coalesce(e.is_latest_log, false) AS in_latest_log,
       count(e.log_id) OVER pair AS mention_count, count(DISTINCT e.map_by) OVER pair AS method_count
FROM (SELECT DISTINCT scan_id, store_planogram_id FROM active_reports WHERE store_planogram_id IS NOT NULL) a
LEFT JOIN majority_log_entries e
    ON e.scan_id = a.scan_id AND e.store_planogram_id = a.store_planogram_id AND e.map_by IS NOT NULL
WINDOW pair AS (PARTITION BY a.scan_id, a.store_planogram_id)
QUALIFY row_number() OVER (pair ORDER BY e.scan_created_date DESC NULLS FIRST, e.log_id DESC) = 1
