SELECT *, count(*) OVER (PARTITION BY batch) AS batch_size, max(batch) OVER () AS batch_count
FROM (SELECT id AS scan_id, row_number() OVER (ORDER BY id) AS ordinal, (ordinal + 9) // 10 AS batch FROM scans)
