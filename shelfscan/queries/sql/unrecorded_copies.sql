-- uses: linked_files
WITH sets AS (
    SELECT scan_id, list_sort(list(DISTINCT content)) AS images
    FROM linked_files WHERE octet_length(content) > 0 GROUP BY scan_id
), members AS (
    SELECT scan_id, min(scan_id) OVER (PARTITION BY images) AS origin_scan_id, store_id, created_at,
           len(images) AS image_count, count(*) OVER (PARTITION BY images) AS group_size
    FROM sets JOIN scans ON id = scan_id
)
SELECT * FROM members m
WHERE scan_id <> origin_scan_id
  AND NOT EXISTS (SELECT 1 FROM scan_mappings WHERE target_scan_id = m.scan_id)
  AND NOT EXISTS (SELECT 1 FROM linked_files a JOIN linked_files b USING (file_id)
                  WHERE a.scan_id = m.scan_id AND b.scan_id = m.origin_scan_id)
