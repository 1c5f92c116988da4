-- uses: requested_scans
WITH checkpoints AS (
    SELECT run_id, try_cast(checkpoint_json AS JSON) AS document,
           json_type(document) IS NOT DISTINCT FROM 'OBJECT' AS readable
    FROM copy_runs WHERE checkpoint_json IS NOT NULL
), states AS (
    SELECT run_id, readable, batch,
           list_contains(json_extract(document, '$.completed_batches[*]'), to_json(batch)) IS TRUE AS completed,
           list_bool_or(list_transform(json_extract(document, '$.scan_mapping[*]'), lambda pair:
               regexp_full_match(pair, '\[' || scan_id || ',-?[0-9]+\]'))) IS TRUE AS recorded
    FROM requested_scans JOIN checkpoints USING (run_id)
)
SELECT run_id, readable, max(batch) AS batch_count, min(batch) FILTER (NOT completed) AS next_batch,
       count(*) FILTER (completed AND recorded) AS kept_scans,
       count(*) FILTER (completed AND NOT recorded) AS closed_scans, count(*) FILTER (NOT completed) AS open_scans
FROM states GROUP BY run_id, readable
