-- uses: compare_scans
SELECT run_id, comment, colour, colour_hex, count(*) AS row_count, count(DISTINCT source_scan_id) AS scan_count,
       count(*) FILTER (NOT matched) AS fallback_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM compare_scans
JOIN (VALUES ('Wrong POG Name Mapping', 'red', 'FFCCCC'),
             ('Same POG Name but Different Section', 'orange', 'FFE6CC'),
             ('Target Has Additional Section (Source Does Not)', 'yellow', 'FFFFCC'),
             ('Target Has Higher POG% Than Source', 'blue', 'CCE6FF'),
             ('No Issues', 'green', 'CCFFCC')) colours(comment, colour, colour_hex) USING (comment)
GROUP BY run_id, comment, colour, colour_hex
