-- uses: requested_scans, mapping_current
WITH mapped AS (SELECT * FROM mapping_current WHERE status = 'mapped')
SELECT run_id, scan_id, batch, EXISTS (
           SELECT 1 FROM mapped m WHERE m.source_scan_id = r.scan_id AND m.run_id <> r.run_id) AS copied_in_other_run
FROM requested_scans r
WHERE NOT EXISTS (SELECT 1 FROM mapped m WHERE m.source_scan_id = r.scan_id AND m.run_id = r.run_id)
