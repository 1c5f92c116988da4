-- uses: report_rows
SELECT scan_id, store_name, category_id, category_name, store_planogram_id, planogram_name, section_id, section_name,
       pre_pog_percentage, post_pog_percentage, pre_osa_percentage, post_osa_percentage
FROM report_rows
