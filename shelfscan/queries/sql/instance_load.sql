WITH tables(table_name, column_count) AS (
    VALUES ('scans', 8), ('scan_files', 3), ('image_files', 3), ('realogram_bays', 2), ('compliance_reports', 13),
           ('daily_compliance', 10), ('majority_logs', 4), ('planograms', 4), ('store_planograms', 3),
           ('master_data', 3)
), first_columns(source, k) AS (
    SELECT 'scans', id FROM scans
    UNION ALL SELECT 'scan_files', scan_id FROM scan_files
    UNION ALL SELECT 'image_files', file_id FROM image_files
    UNION ALL SELECT 'realogram_bays', realogram_id FROM realogram_bays
    UNION ALL SELECT 'compliance_reports', id FROM compliance_reports
    UNION ALL SELECT 'daily_compliance', store_planogram_id FROM daily_compliance
    UNION ALL SELECT 'majority_logs', id FROM majority_logs
    UNION ALL SELECT 'planograms', id FROM planograms
    UNION ALL SELECT 'store_planograms', id FROM store_planograms
    UNION ALL SELECT 'master_data', id FROM master_data
)
SELECT table_name, column_count, count(source) AS row_count, count(source) - count(k) AS null_keys,
       count(DISTINCT k) AS distinct_keys
FROM tables LEFT JOIN first_columns ON source = table_name
GROUP BY table_name, column_count
