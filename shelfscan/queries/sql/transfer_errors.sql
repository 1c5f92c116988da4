-- uses: distinct_calls
WITH failures AS (
    SELECT *, EXISTS (SELECT 1 FROM distinct_calls later
                      WHERE later.run_id = c.run_id AND later.stage = c.stage AND later.item_id = c.item_id
                        AND later.attempt > c.attempt AND later.ok) AS recovered
    FROM distinct_calls c
    WHERE stage IS NOT NULL AND item_id IS NOT NULL AND attempt IS NOT NULL AND ok IS NOT TRUE
)
SELECT run_day, stage, error, count(*) AS failed_calls, count(DISTINCT run_id) AS run_count,
       count(*) FILTER (recovered) AS recovered_calls
FROM failures GROUP BY run_day, stage, error
