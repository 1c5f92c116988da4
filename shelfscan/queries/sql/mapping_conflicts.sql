-- uses: mapping_current
SELECT * FROM (
    SELECT run_id, source_scan_id, target_scan_id, source_scan_id NOT IN (SELECT id FROM scans) AS unknown_source,
           target_scan_id NOT IN (SELECT id FROM scans) AS unknown_target,
           source_scan_id = target_scan_id AS self_mapped,
           count(DISTINCT source_scan_id) OVER (PARTITION BY target_scan_id) AS target_sources
    FROM mapping_current WHERE status = 'mapped')
WHERE unknown_source OR unknown_target OR self_mapped OR target_sources > 1
