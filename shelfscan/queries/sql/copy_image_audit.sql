-- uses: existing_pairs, linked_files
WITH images AS (
    SELECT scan_id, list(DISTINCT content) AS items FROM linked_files WHERE content IS NOT NULL GROUP BY scan_id
), sizes AS (
    SELECT run_id, source_scan_id, target_scan_id, coalesce(len(s.items), 0) AS source_images,
           coalesce(len(t.items), 0) AS target_images, coalesce(len(list_intersect(s.items, t.items)), 0) AS shared
    FROM existing_pairs
    LEFT JOIN images s ON s.scan_id = source_scan_id
    LEFT JOIN images t ON t.scan_id = target_scan_id
)
SELECT * EXCLUDE (shared), source_images - shared AS lost_images, target_images - shared AS foreign_images,
       source_images > 0 AND lost_images = 0 AND foreign_images = 0 AS intact
FROM sizes
