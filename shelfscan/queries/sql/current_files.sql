-- The mapping file that counts for each run.
SELECT run_id, file_name
FROM scan_mappings
GROUP BY run_id, file_name
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id ORDER BY starts_with(file_name, 'scan_mapping') DESC, max(written_at) DESC, file_name DESC)
