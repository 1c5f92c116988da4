-- uses: linked_files
SELECT s.id AS scan_id,
       coalesce(list({'file_id': file_id, 'type': type} ORDER BY file_id) FILTER (file_id IS NOT NULL), []) AS files,
       count(file_id) AS file_count
FROM scans s LEFT JOIN linked_files f ON f.scan_id = s.id
GROUP BY s.id
