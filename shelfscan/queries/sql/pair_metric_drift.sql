-- uses: first_row_pairs
WITH metrics AS (
    SELECT run_id,
           unnest(['pre_pog_percentage', 'post_pog_percentage', 'pre_osa_percentage', 'post_osa_percentage',
                   'ok_count', 'wandering_count', 'oos_count', 'hole_count']) AS metric,
           unnest([s.pre_pog_percentage, s.post_pog_percentage, s.pre_osa_percentage, s.post_osa_percentage,
                   s.ok_count, s.wandering_count, s.oos_count, s.hole_count]) AS a,
           unnest([t.pre_pog_percentage, t.post_pog_percentage, t.pre_osa_percentage, t.post_osa_percentage,
                   t.ok_count, t.wandering_count, t.oos_count, t.hole_count]) AS b
    FROM first_row_pairs
    WHERE comment NOT IN ('Wrong POG Name Mapping', 'Same POG Name but Different Section')
)
SELECT run_id, metric, count(*) AS pair_count, avg(a) AS source_mean, avg(b) AS target_mean,
       avg(abs(b - a)) AS mean_abs_change, count(*) FILTER (b > a) AS higher, count(*) FILTER (b < a) AS lower
FROM metrics WHERE NOT isnan(a) AND NOT isnan(b) GROUP BY run_id, metric
