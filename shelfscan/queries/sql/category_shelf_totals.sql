-- uses: active_reports, report_rates
SELECT ['store', 'category', NULL, 'all'][grouping(selected_category_id, store_id) + 1] AS level,
       selected_category_id AS category_id, store_id, count(DISTINCT scan_id) AS scan_count, count(*) AS report_count,
       coalesce(sum(r.ok_count), 0)::BIGINT AS ok_count, coalesce(sum(r.wandering_count), 0)::BIGINT AS wandering_count,
       coalesce(sum(r.oos_count), 0)::BIGINT AS oos_count, coalesce(sum(r.hole_count), 0)::BIGINT AS hole_count,
       coalesce(sum(r.oos_count), 0) / nullif(sum(list_sum([r.ok_count, r.wandering_count, r.oos_count])), 0)
           AS oos_share
FROM active_reports JOIN report_rates r USING (report_id)
WHERE completed
GROUP BY ROLLUP (selected_category_id, store_id)
