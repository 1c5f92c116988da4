-- uses: pair_verdicts
SELECT copy_mode, target_map_by AS map_by, count(*) AS pair_count,
       count(*) FILTER (comment = 'Wrong POG Name Mapping') AS wrong_planogram,
       count(*) FILTER (comment = 'Same POG Name but Different Section') AS wrong_section,
       (pair_count - wrong_planogram - wrong_section) / pair_count AS accuracy
FROM pair_verdicts LEFT JOIN copy_runs USING (run_id)
WHERE source_planogram_name <> ''
GROUP BY copy_mode, target_map_by
