-- uses: request_bodies
SELECT m.key AS key_name,
       CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN m.type = 'VARCHAR' THEN 'string' ELSE lower(m.type) END AS json_type,
       count(*) AS scan_count, min(scan_id) AS first_scan_id,
       CASE WHEN m.key IN ('store', 'files', 'captured_at') THEN 'set'
            WHEN m.key IN ('task_id', 'id', 'created_at', 'updated_at') THEN 'dropped'
            WHEN m.key IN ('category_id', 'section_id', 'store_planogram', 'aisle', 'replace_id')
            THEN 'dropped_in_auto' ELSE 'kept' END AS treatment
FROM request_bodies, json_each(body) m
GROUP BY ALL
