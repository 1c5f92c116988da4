-- The compared rows in the layout of the analysis.
-- uses: compared_rows
SELECT pairing, run_id,
       s.scan_id AS source_scan_id, paired_target AS target_scan_id,
       s.store_planogram_id AS source_store_planogram_id, t.store_planogram_id AS target_store_planogram_id,
       s.planogram_name AS source_planogram_name, t.planogram_name AS target_planogram_name,
       s.section_id AS source_section_id, t.section_id AS target_section_id,
       s.section_name AS source_section_name, t.section_name AS target_section_name,
       s.is_additional_section AS source_is_additional_section, t.is_additional_section AS target_is_additional_section,
       s.pre_pog_percentage AS source_pre_pog_percentage, t.pre_pog_percentage AS target_pre_pog_percentage,
       s.post_pog_percentage AS source_post_pog_percentage, t.post_pog_percentage AS target_post_pog_percentage,
       s.pre_osa_percentage AS source_pre_osa_percentage, t.pre_osa_percentage AS target_pre_osa_percentage,
       s.post_osa_percentage AS source_post_osa_percentage, t.post_osa_percentage AS target_post_osa_percentage,
       s.ok_count AS source_ok_count, t.ok_count AS target_ok_count,
       s.wandering_count AS source_wandering_count, t.wandering_count AS target_wandering_count,
       s.oos_count AS source_oos_count, t.oos_count AS target_oos_count,
       s.hole_count AS source_hole_count, t.hole_count AS target_hole_count,
       comment, t.map_by_value AS mav2_map_by, matched
FROM compared_rows
