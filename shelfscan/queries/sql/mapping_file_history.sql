-- uses: current_files
SELECT run_id, file_name, max(written_at) AS written_at, count(target_scan_id) AS mapped_lines,
       count(source_scan_id) FILTER (target_scan_id IS NULL) AS pending_lines,
       count(*) - mapped_lines - pending_lines AS blank_lines, count(c.run_id) > 0 AS is_current
FROM (SELECT DISTINCT * FROM scan_mappings) LEFT JOIN current_files c USING (run_id, file_name)
GROUP BY run_id, file_name
