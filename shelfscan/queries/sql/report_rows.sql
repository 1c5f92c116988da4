-- The enriched facts under the reports' column names, with the shelf counts and each row's place in its scan.
-- uses: scan_facts_enriched
SELECT f.*, pre_compliance AS pre_pog_percentage, post_compliance AS post_pog_percentage,
       pre_osa AS pre_osa_percentage, post_osa AS post_osa_percentage,
       if(report_id IS NULL, 0, r.ok_count) AS ok_count, if(report_id IS NULL, 0, r.wandering_count) AS wandering_count,
       if(report_id IS NULL, 0, r.oos_count) AS oos_count, if(report_id IS NULL, 0, r.hole_count) AS hole_count,
       row_number() OVER (PARTITION BY scan_id ORDER BY compliance_report_id, realogram_bay_id, pre_compliance,
                          post_compliance, pre_osa, post_osa) AS row_no
FROM scan_facts_enriched f LEFT JOIN report_rates r ON r.report_id = f.compliance_report_id
