-- uses: scan_id_tokens
WITH judged AS (
    SELECT run_id,
           CASE WHEN count(token) = 0 THEN 'no_ids'
                WHEN bool_or(problem = 'not_integer') THEN 'not_integer'
                WHEN bool_or(problem = 'not_positive') THEN 'not_positive'
                WHEN target_store_id IS NULL THEN 'no_store'
                WHEN copy_mode IS NULL OR copy_mode NOT IN ('mapped', 'auto') THEN 'bad_mode' END AS reason,
           count(token) AS token_count, count(DISTINCT scan_id) AS distinct_ids,
           count(DISTINCT scan_id) - count(DISTINCT s.id) AS unknown_ids
    FROM copy_runs LEFT JOIN scan_id_tokens USING (run_id) LEFT JOIN scans s ON s.id = scan_id
    GROUP BY run_id, target_store_id, copy_mode
)
SELECT run_id, reason IS NULL AS accepted, * EXCLUDE (run_id) FROM judged
