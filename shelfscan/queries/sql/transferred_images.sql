-- What an image transfer reports, apart from the new ids.
-- uses: linked_files
SELECT file_id, count(*) AS scan_count,
       CASE WHEN NOT listed THEN 'not_found' WHEN content IS NULL THEN 'unreadable' ELSE 'stored' END AS status,
       CASE WHEN content IS NOT NULL THEN original_filename END AS original_filename,
       octet_length(content) AS byte_count, sha256(content) AS sha256
FROM linked_files GROUP BY ALL
