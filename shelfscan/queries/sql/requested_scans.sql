-- uses: copy_request_validation
WITH numbered AS (
    SELECT run_id, scan_id, row_number() OVER (PARTITION BY run_id ORDER BY scan_id) AS ordinal,
           (ordinal + 9) // 10 AS batch, store_id, created_at
    FROM (SELECT DISTINCT run_id, scan_id FROM scan_id_tokens)
    JOIN copy_request_validation USING (run_id) JOIN scans ON id = scan_id
    WHERE accepted
)
SELECT run_id, scan_id, ordinal, batch, max(batch) OVER (PARTITION BY run_id) AS batch_count, store_id, created_at
FROM numbered
