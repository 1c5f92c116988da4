-- The pairs of each way to compare: all that are mapped, the picked ones, or listed sources with chosen targets.
-- uses: mapping_current, mapping_pick_targets, requested_scans
WITH mapped AS (SELECT m.*, x.id AS existing FROM mapping_current m LEFT JOIN scans x ON x.id = m.target_scan_id),
picked AS (SELECT run_id, target_scan_id FROM mapping_pick_targets WHERE selection_ok),
chosen AS (
    SELECT run_id, list(target_scan_id) AS targets
    FROM (FROM picked UNION SELECT run_id, target_scan_id FROM mapped JOIN copy_runs USING (run_id) WHERE picks IS NULL)
    WHERE target_scan_id IN (SELECT id FROM scans) GROUP BY run_id
)
SELECT 'mapped' AS pairing, run_id, source_scan_id, existing IS NOT NULL AS matched,
       coalesce(existing, min(existing) OVER (PARTITION BY run_id)) AS target_scan_id
FROM mapped QUALIFY count(existing) OVER (PARTITION BY run_id) > 0
UNION ALL
SELECT 'picked', run_id, source_scan_id, existing IS NOT NULL, target_scan_id
FROM mapped SEMI JOIN picked USING (run_id, target_scan_id)
UNION ALL
SELECT 'chosen', r.run_id, r.scan_id, list_contains(targets, existing) IS TRUE AS own,
       if(own, existing, list_min(targets))
FROM requested_scans r JOIN chosen USING (run_id)
LEFT JOIN mapped m ON m.run_id = r.run_id AND m.source_scan_id = r.scan_id
