-- uses: ranked_logs
SELECT id AS log_id, try_cast(k AS BIGINT) AS scan_id, store_planogram_id, scan_created_date,
       CASE WHEN json_type(entries, '/' || k || '/map_by') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN json_extract_string(entries, '/' || k || '/map_by') END AS map_by,
       is_latest_log
FROM (SELECT *, unnest(json_keys(entries)) AS k FROM ranked_logs)
WHERE regexp_full_match(k, '[1-9][0-9]*') AND try_cast(k AS BIGINT) IS NOT NULL
