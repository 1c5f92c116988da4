-- uses: active_reports
SELECT s.id AS scan_id, r.report_id AS compliance_report_id, selected.name AS selected_category_name,
       planned.name AS pog_category_name
FROM scans s
LEFT JOIN active_reports r ON r.scan_id = s.id
LEFT JOIN master_data selected ON selected.kind = 'category' AND selected.id = s.selected_category_id
LEFT JOIN store_planograms sp ON sp.id = r.store_planogram_id
LEFT JOIN planograms p ON p.id = sp.planogram_id
LEFT JOIN master_data planned ON planned.kind = 'category' AND planned.id = p.category_id
