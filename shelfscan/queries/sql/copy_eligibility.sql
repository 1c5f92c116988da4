-- uses: request_bodies, linked_files
WITH counted AS (
    SELECT scan_id, count(file_id) AS file_count, count(content) AS available_count
    FROM request_bodies LEFT JOIN linked_files USING (scan_id) GROUP BY scan_id
)
SELECT scan_id, file_count, available_count,
       CASE WHEN body IS NOT NULL THEN if(wrapped, 'raw_data', 'top_level') END AS body_source,
       CASE WHEN provided_values IS NULL OR json_type(document) = 'NULL' THEN 'no_payload'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'invalid_payload'
            WHEN body IS NULL THEN 'invalid_raw_data'
            WHEN available_count = 0 THEN 'no_files' END AS mapped_reason,
       if(body_source = 'top_level', 'invalid_raw_data', mapped_reason) AS auto_reason
FROM request_bodies JOIN counted USING (scan_id)
