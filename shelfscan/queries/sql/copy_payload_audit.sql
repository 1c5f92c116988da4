-- A member's value is written as the sorted list of its paths and leaves, so that key order does not matter.
-- uses: mapping_current, request_bodies
WITH members AS (
    SELECT scan_id, m.key AS k, list_sort(list(leaf.fullkey || ' ' ||
        CASE WHEN leaf.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN leaf.atom::VARCHAR::DECIMAL(38, 15)::VARCHAR
             ELSE concat(leaf.type, leaf.atom) END)) AS v
    FROM request_bodies, json_each(body) m, json_tree(json_array(m.value)) leaf
    GROUP BY scan_id, m.key
), bodies AS (
    SELECT scan_id, json_keys(body) AS ks, body, vs
    FROM request_bodies
    LEFT JOIN (SELECT scan_id, map(list(k), list(v)) AS vs FROM members GROUP BY scan_id) USING (scan_id)
    WHERE body IS NOT NULL
), pairs AS (
    SELECT run_id, source_scan_id, target_scan_id, target_store_id, s.vs AS source_values, t.vs AS target_values,
           t.ks AS target_keys, t.body AS target_body,
           ['task_id', 'id', 'created_at', 'updated_at'] || if(
               copy_mode = 'auto', ['category_id', 'section_id', 'store_planogram', 'aisle', 'replace_id'], []
           ) AS dropped, s.ks AS source_keys
    FROM mapping_current JOIN copy_runs USING (run_id)
    JOIN bodies s ON s.scan_id = source_scan_id JOIN bodies t ON t.scan_id = target_scan_id
    WHERE copy_mode IN ('mapped', 'auto')
), keyed AS (
    SELECT *, list_sort(list_filter(
        source_keys, lambda k: NOT list_contains(dropped || ['store', 'files', 'captured_at'], k))) AS kept
    FROM pairs
)
SELECT run_id, source_scan_id, target_scan_id, list_sort(list_intersect(dropped, target_keys)) AS leaked_keys,
       list_filter(kept, lambda k: NOT list_contains(target_keys, k)) AS lost_keys,
       list_filter(kept, lambda k: source_values[k] <> target_values[k]) AS changed_keys,
       coalesce(try_cast(json_extract(target_body, '$.store')::VARCHAR AS DOUBLE) = target_store_id, false) AS store_ok
FROM keyed
