-- uses: distinct_calls
SELECT run_id, batch, attempt, stage, count(DISTINCT item_id) AS attempted,
       count(DISTINCT item_id) FILTER (ok) AS succeeded, (100 * succeeded // attempted)::INTEGER AS "percent",
       if(stage = 'create', 50, 80) AS gate_percent, "percent" < gate_percent AS under_gate
FROM distinct_calls
WHERE batch IS NOT NULL AND attempt IS NOT NULL AND item_id IS NOT NULL AND stage IN ('fetch', 'store', 'create')
GROUP BY run_id, batch, attempt, stage
