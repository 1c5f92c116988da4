-- uses: requested_scans, distinct_calls
WITH outcomes AS (
    SELECT run_id, batch, CASE
        WHEN EXISTS (SELECT 1 FROM distinct_calls c
                     WHERE c.run_id = r.run_id AND stage = 'create' AND item_id = r.scan_id AND ok) THEN 'created'
        WHEN EXISTS (SELECT 1 FROM distinct_calls c
                     WHERE c.run_id = r.run_id AND stage = 'create' AND item_id = r.scan_id)
          OR EXISTS (SELECT 1 FROM distinct_calls c
                     WHERE c.run_id = r.run_id AND stage IN ('fetch', 'store') AND c.batch = r.batch
                       AND attempt >= 4 AND ok IS NOT TRUE) THEN 'failed'
        ELSE 'skipped' END AS status
    FROM requested_scans r
), levels AS (
    SELECT * FROM outcomes
    UNION ALL
    SELECT run_id, 0, status FROM copy_request_validation LEFT JOIN outcomes USING (run_id) WHERE accepted
)
SELECT run_id, batch, count(status) AS total, count(*) FILTER (status = 'created') AS created,
       count(*) FILTER (status = 'failed') AS failed, count(*) FILTER (status = 'skipped') AS skipped,
       coalesce(100 * created / nullif(total - failed, 0), 0) AS success_rate,
       coalesce(100 * created / nullif(total, 0), 0) AS created_rate
FROM levels GROUP BY run_id, batch
