-- uses: linked_files, request_bodies, active_reports
WITH requests AS (
    SELECT scan_id, CASE WHEN wrapped AND body IS NOT NULL THEN body
                         WHEN json_exists(document, '$.store_planogram') THEN document END AS request
    FROM request_bodies
), named AS (
    SELECT scan_id, list_any_value(list_transform(['$.store_planogram', '$.store_planogram_id'], lambda k:
        CASE WHEN json_type(request, k) = 'VARCHAR' THEN nullif(json_extract_string(request, k), '')
             WHEN json_type(request, k) IN ('BIGINT', 'UBIGINT') THEN nullif(json_extract_string(request, k), '0') END
    )) AS store_pog_id
    FROM requests
), first_reports AS (
    SELECT DISTINCT ON (scan_id) scan_id, section_name FROM active_reports ORDER BY scan_id, report_id
), parts AS (
    SELECT scan_id, file_id, row_number() OVER (PARTITION BY scan_id ORDER BY file_id) AS file_no, section_name,
           store_pog_id, regexp_extract(ltrim(string_split(type, '/')[-1], '.'), '\.[^.]*$') AS extension
    FROM linked_files JOIN named USING (scan_id) LEFT JOIN first_reports USING (scan_id)
)
SELECT * EXCLUDE (extension), regexp_replace(concat(
           scan_id, '_' || trim(nullif(section_name, ''), '. '), '_' || trim(store_pog_id, '. '),
           '-' || nullif(file_no, 1), coalesce(nullif(extension, ''), '.jpg')), '[<>:"/\\|?*]', '_', 'g') AS filename
FROM parts
