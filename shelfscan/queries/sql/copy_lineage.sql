-- uses: mapping_current
WITH RECURSIVE parents AS (
    SELECT target_scan_id AS scan_id, min(source_scan_id) AS parent_scan_id
    FROM mapping_current WHERE target_scan_id <> source_scan_id GROUP BY target_scan_id
), walks(scan_id, ancestor, visited) AS (
    SELECT scan_id, parent_scan_id, [scan_id] FROM parents
    UNION ALL
    SELECT w.scan_id, p.parent_scan_id, list_append(visited, ancestor)
    FROM walks w JOIN parents p ON p.scan_id = w.ancestor WHERE NOT list_contains(visited, ancestor)
), roots AS (
    SELECT * FROM walks WHERE ancestor NOT IN (SELECT scan_id FROM parents)
)
SELECT scan_id, parent_scan_id, ancestor AS root_scan_id, len(visited) AS depth, ancestor IS NULL AS in_cycle
FROM parents LEFT JOIN roots USING (scan_id)
