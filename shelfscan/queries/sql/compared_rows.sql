-- Every report row (s) of a paired source beside the first row (t) of its target or stand-in, with the verdict.
-- uses: compared_pairs, report_rows
SELECT pairing, run_id, target_scan_id AS paired_target, matched, s, t,
       CASE WHEN t.scan_id IS NULL THEN NULL
            WHEN (nullif(s.planogram_name, '') = t.planogram_name) IS NOT TRUE THEN 'Wrong POG Name Mapping'
            WHEN (nullif(s.section_name, '') = t.section_name) IS NOT TRUE THEN 'Same POG Name but Different Section'
            WHEN t.is_additional_section AND NOT s.is_additional_section
            THEN 'Target Has Additional Section (Source Does Not)'
            WHEN t.pre_pog_percentage > s.pre_pog_percentage AND NOT isnan(t.pre_pog_percentage)
            THEN 'Target Has Higher POG% Than Source'
            ELSE 'No Issues' END AS comment
FROM compared_pairs
JOIN report_rows s ON s.scan_id = source_scan_id
LEFT JOIN report_rows t ON t.scan_id = target_scan_id AND t.row_no = 1
