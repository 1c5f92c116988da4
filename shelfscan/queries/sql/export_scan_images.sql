-- uses: export_manifest, scan_batches
SELECT scan_id, file_id, batch, filename,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN contains(filename, chr(0)) OR strlen(filename) > 255 THEN 'bad_name' ELSE 'written' END AS status,
       CASE WHEN status = 'written' THEN octet_length(content) END AS byte_count,
       CASE WHEN status = 'written' THEN sha256(content) END AS sha256
FROM export_manifest JOIN scan_batches USING (scan_id) LEFT JOIN image_files USING (file_id)
