-- uses: compared_rows
SELECT run_id,
       s.scan_id AS source_scan_id, t.scan_id AS target_scan_id,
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
       s.planogram_unique_count AS source_planogram_unique_count,
       t.planogram_unique_count AS target_planogram_unique_count,
       s.planogram_all_count AS source_planogram_all_count, t.planogram_all_count AS target_planogram_all_count,
       s.realogram_unique_count AS source_realogram_unique_count,
       t.realogram_unique_count AS target_realogram_unique_count,
       s.realogram_all_count AS source_realogram_all_count, t.realogram_all_count AS target_realogram_all_count,
       CASE WHEN s.planogram_name IS DISTINCT FROM t.planogram_name THEN 'Different Store POG Mapped'
            WHEN s.section_name IS DISTINCT FROM t.section_name THEN 'Different Section Mapped'
            WHEN t.pre_pog_percentage > s.pre_pog_percentage AND NOT isnan(t.pre_pog_percentage)
            THEN 'Better Mapping (Higher Target POG)'
            ELSE 'No Issues' END AS comment,
       t.map_by_value AS mav2_map_by, matched
FROM compared_rows WHERE pairing = 'mapped'
