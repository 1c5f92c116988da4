-- The service calls of all runs, each once.
SELECT DISTINCT run_id, started_at::DATE AS run_day, c.batch, c.attempt, c.stage, c.item_id, c.ok, c.error
FROM (SELECT run_id, started_at, unnest(calls) AS c FROM copy_runs)
