-- uses: distinct_calls
WITH last_calls AS (
    SELECT * FROM distinct_calls
    WHERE stage = 'create' AND item_id IS NOT NULL AND attempt IS NOT NULL
    WINDOW scan AS (PARTITION BY run_id, item_id)
    QUALIFY attempt = max(attempt) OVER scan AND NOT bool_or(ok IS TRUE) OVER scan
)
SELECT run_id, item_id AS source_scan_id, attempt AS attempts, greatest(4 - attempt, 0) AS attempts_left,
       min(error) AS last_error, if(attempt < 4, 'retry', 'exhausted') AS state
FROM last_calls GROUP BY run_id, item_id, attempt
