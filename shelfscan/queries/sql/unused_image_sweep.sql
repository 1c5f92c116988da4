SELECT file_id,
       CASE WHEN file_id IN (SELECT file_id FROM scan_files JOIN scans ON id = scan_id) THEN 'kept'
            WHEN file_id IN (SELECT file_id FROM scan_files) THEN 'scan_gone' ELSE 'never_linked' END AS status,
       octet_length(content) AS byte_count, sha256(content) AS sha256
FROM image_files
