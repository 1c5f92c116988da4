-- uses: current_files
WITH targets AS (
    SELECT s.run_id, s.source_scan_id, f.file_name, (
        SELECT m.target_scan_id FROM scan_mappings m
        WHERE m.run_id = s.run_id AND m.file_name = f.file_name AND m.source_scan_id = s.source_scan_id
        ORDER BY m.line_no DESC LIMIT 1) AS target_scan_id
    FROM (SELECT DISTINCT run_id, source_scan_id FROM scan_mappings WHERE source_scan_id IS NOT NULL) s
    JOIN current_files f USING (run_id)
)
SELECT run_id, source_scan_id, target_scan_id, if(target_scan_id IS NULL, 'pending', 'mapped') AS status, file_name
FROM targets
