-- uses: first_row_pairs
SELECT run_id, s.scan_id AS source_scan_id, t.scan_id AS target_scan_id,
       s.compliance_report_id AS source_report_id, t.compliance_report_id AS target_report_id,
       s.planogram_name AS source_planogram_name, t.planogram_name AS target_planogram_name,
       t.map_by_value AS target_map_by, comment
FROM first_row_pairs
