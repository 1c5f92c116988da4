-- uses: report_rows
SELECT scan_id, 'processed' AS scan_status, store_planogram_id, planogram_name, section_id, section_name,
       is_additional_section, pre_pog_percentage, post_pog_percentage, pre_osa_percentage, post_osa_percentage,
       ok_count, wandering_count, oos_count, hole_count, planogram_unique_count, planogram_all_count,
       realogram_unique_count, realogram_all_count, majority_v2_id, majority_store_planogram_id, majority_created_at,
       majority_data, map_by_value
FROM report_rows
