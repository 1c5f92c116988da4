-- uses: existing_pairs, active_reports
WITH sections AS (
    SELECT scan_id, list(DISTINCT json_array(p.name, section_name)::VARCHAR) AS items
    FROM active_reports JOIN planograms p ON p.id = planogram_id
    WHERE p.name <> '' AND section_name <> '' GROUP BY scan_id
)
SELECT run_id, source_scan_id, target_scan_id, coalesce(len(list_intersect(s.items, t.items)), 0) AS shared,
       coalesce(len(s.items), 0) - shared AS only_source, coalesce(len(t.items), 0) - shared AS only_target,
       shared / nullif(shared + only_source + only_target, 0) AS overlap
FROM existing_pairs
LEFT JOIN sections s ON s.scan_id = source_scan_id
LEFT JOIN sections t ON t.scan_id = target_scan_id
