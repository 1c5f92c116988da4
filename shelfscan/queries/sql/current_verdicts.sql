-- What the stream of verdicts comes to.
-- uses: pair_verdicts
SELECT run_id, source_scan_id, target_scan_id, file_name, comment
FROM pair_verdicts JOIN current_files USING (run_id)
