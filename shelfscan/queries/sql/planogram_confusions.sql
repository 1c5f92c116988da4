-- uses: pair_verdicts
WITH combinations AS (
    SELECT source_planogram_name, target_planogram_name, count(*) AS pair_count, count(DISTINCT run_id) AS run_count,
           (sum(count(*)) OVER (PARTITION BY source_planogram_name))::BIGINT AS source_total
    FROM pair_verdicts
    WHERE source_planogram_name <> '' AND target_planogram_name <> ''
    GROUP BY source_planogram_name, target_planogram_name
)
SELECT *, pair_count / source_total AS share, row_number() OVER (
           PARTITION BY source_planogram_name ORDER BY pair_count DESC, target_planogram_name) AS position
FROM combinations WHERE source_planogram_name <> target_planogram_name
