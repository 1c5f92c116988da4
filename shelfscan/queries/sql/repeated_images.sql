SELECT sha256(content) AS sha256, octet_length(content) AS byte_count, count(*) AS file_count,
       min(file_id) AS first_file_id, (count(*) - 1) * octet_length(content) AS spare_bytes
FROM image_files WHERE content IS NOT NULL GROUP BY content HAVING count(*) > 1
