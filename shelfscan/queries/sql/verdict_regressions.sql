-- uses: pair_verdicts
WITH steps AS (
    SELECT run_id, source_scan_id, copy_mode, lag(run_id) OVER copies AS previous_run_id,
           lag(comment) OVER copies AS previous_comment, comment,
           ['Wrong POG Name Mapping', 'Same POG Name but Different Section'] AS bad
    FROM pair_verdicts JOIN copy_runs USING (run_id)
    WHERE copy_mode IS NOT NULL
    WINDOW copies AS (PARTITION BY source_scan_id, copy_mode ORDER BY started_at, run_id)
)
SELECT * EXCLUDE (bad),
       CASE WHEN list_contains(bad, comment) AND NOT list_contains(bad, previous_comment) THEN 'regressed'
            WHEN list_contains(bad, previous_comment) AND NOT list_contains(bad, comment) THEN 'fixed'
            WHEN comment = previous_comment THEN 'same' ELSE 'changed' END AS change
FROM steps WHERE previous_run_id IS NOT NULL
