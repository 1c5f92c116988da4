-- uses: scan_sections, report_rates, majority_log_entries
SELECT s.id AS scan_id, store.id AS store_id, store.name AS store_name, s.created_at AS scan_created_at,
       s.selected_category_id AS category_id, category.name AS category_name, b.realogram_id,
       b.bay_id AS realogram_bay_id, r.id AS compliance_report_id, r.section_id, r.section_name,
       r.store_planogram_id, p.id AS planogram_id, p.name AS planogram_name, r.aisle_name,
       EXISTS (SELECT 1 FROM scan_sections x
               WHERE x.scan_id = s.id AND x.section_id = r.section_id AND x.is_additional_section
       ) AS is_additional_section,
       coalesce(r.compliance_rate, 0) AS pog_percentage,
       CASE WHEN r.id IS NULL THEN 0 ELSE rates.osa_percentage END AS osa_percentage,
       coalesce(d.pre_osa, 0) AS pre_osa, coalesce(d.post_osa, 0) AS post_osa,
       coalesce(d.pre_compliance, 0) AS pre_compliance, coalesce(d.post_compliance, 0) AS post_compliance,
       r.facing_compliance_rate, r.sequence_compliance_rate, r.initial_pre_compliance,
       d.initial_pre_compliance AS spc_initial_pre_compliance, rates.compliance_rates_json,
       (SELECT count(DISTINCT x.planogram_id) FROM active_reports x WHERE x.scan_id = s.id) AS planogram_unique_count,
       (SELECT count(x.planogram_id) FROM active_reports x WHERE x.scan_id = s.id) AS planogram_all_count,
       (b.realogram_id IS NOT NULL)::BIGINT AS realogram_unique_count,
       (b.realogram_id IS NOT NULL)::BIGINT AS realogram_all_count,
       l.id AS majority_v2_id, l.store_planogram_id AS majority_store_planogram_id,
       l.scan_created_date AS majority_created_at,
       CASE WHEN len(json_keys(l.entries)) > 0 THEN l.entries END AS majority_data, e.map_by AS map_by_value
FROM scans s
LEFT JOIN master_data store ON store.kind = 'store' AND store.id = s.store_id
LEFT JOIN master_data category ON category.kind = 'category' AND category.id = s.selected_category_id
LEFT JOIN realogram_bays b ON b.realogram_id = s.active_realogram_id
LEFT JOIN compliance_reports r ON r.realogram_id = b.realogram_id
LEFT JOIN report_rates rates ON rates.report_id = r.id
LEFT JOIN daily_compliance d
    ON d.store_planogram_id = r.store_planogram_id AND d.compliance_date = r.scan_created_date
LEFT JOIN planograms p ON p.id = r.planogram_id
LEFT JOIN ranked_logs l ON l.store_planogram_id = r.store_planogram_id AND l.is_latest_log
LEFT JOIN majority_log_entries e ON e.log_id = l.id AND e.scan_id = s.id
