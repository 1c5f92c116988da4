-- Each existing scan's distinct files, with their smallest type and their content, if the file store has any.
SELECT scan_id, file_id, type, content, original_filename, i.file_id IS NOT NULL AS listed
FROM (SELECT scan_id, file_id, min(file_type) AS type FROM scan_files
      WHERE file_id IS NOT NULL AND scan_id IN (SELECT id FROM scans) GROUP BY scan_id, file_id)
LEFT JOIN image_files i USING (file_id)
