-- uses: current_files
WITH choices AS (
    SELECT run_id, list(target_scan_id ORDER BY line_no) AS targets
    FROM (SELECT DISTINCT * FROM scan_mappings) JOIN current_files USING (run_id, file_name)
    WHERE target_scan_id IS NOT NULL GROUP BY run_id
), pieces AS (
    SELECT run_id, generate_subscripts(string_split(picks, ','), 1) AS pick_no,
           trim(unnest(string_split(picks, ',')), E' \t\r\n') AS token
    FROM copy_runs
), resolved AS (
    SELECT run_id, pick_no, token, try_cast(token AS BIGINT) AS n,
           CASE WHEN regexp_full_match(token, '[0-9]+') THEN 'bad_position'
                WHEN regexp_full_match(token, '[+-][0-9]+') THEN 'not_in_mapping' ELSE 'not_integer' END AS failure,
           CASE WHEN failure = 'bad_position' AND n BETWEEN 1 AND len(targets) THEN targets[n]
                WHEN failure = 'not_in_mapping' AND list_contains(targets, n) THEN n END AS target_scan_id
    FROM pieces LEFT JOIN choices USING (run_id)
)
SELECT run_id, pick_no, token, target_scan_id, CASE WHEN target_scan_id IS NULL THEN failure END AS problem,
       bool_and(target_scan_id IS NOT NULL) OVER (PARTITION BY run_id) AS selection_ok
FROM resolved
