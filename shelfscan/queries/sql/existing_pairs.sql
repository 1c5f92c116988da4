-- The current pairs whose two scans both exist.
-- uses: mapping_current
SELECT run_id, source_scan_id, target_scan_id
FROM mapping_current
WHERE source_scan_id IN (SELECT id FROM scans) AND target_scan_id IN (SELECT id FROM scans)
