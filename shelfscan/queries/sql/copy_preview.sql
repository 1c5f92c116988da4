-- uses: requested_scans, copy_eligibility
WITH gates AS (
    SELECT run_id, batch,
           5 * count(DISTINCT file_id) FILTER (content IS NOT NULL) < 4 * count(DISTINCT file_id) AS under_gate
    FROM requested_scans LEFT JOIN linked_files USING (scan_id) GROUP BY run_id, batch
), outcomes AS (
    SELECT run_id, scan_id, if(copy_mode = 'auto', auto_reason, mapped_reason) AS reason,
           CASE WHEN under_gate THEN 'failed' WHEN reason IS NULL THEN 'created'
                WHEN copy_mode = 'mapped' OR reason = 'no_files' THEN 'skipped' ELSE 'failed' END AS status
    FROM requested_scans JOIN gates USING (run_id, batch) JOIN copy_eligibility USING (scan_id)
    JOIN copy_runs USING (run_id)
), needed AS (
    SELECT DISTINCT run_id, file_id, octet_length(content) AS size
    FROM outcomes JOIN linked_files USING (scan_id) WHERE status = 'created' AND content IS NOT NULL
)
SELECT run_id, count(*) AS total, count(*) FILTER (status = 'created') AS created,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'skipped') AS skipped,
       coalesce(100 * created / nullif(total - failed, 0), 0) AS success_rate, 100 * created / total AS created_rate,
       (SELECT count(*) FROM needed n WHERE n.run_id = o.run_id) AS file_count,
       (SELECT coalesce(sum(size), 0)::BIGINT FROM needed n WHERE n.run_id = o.run_id) AS byte_count
FROM outcomes o GROUP BY run_id
