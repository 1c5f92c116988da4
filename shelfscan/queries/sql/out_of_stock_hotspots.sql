-- uses: active_reports, report_rates
WITH sections AS (
    SELECT store_id, store_planogram_id, section_id, sum(oos_count)::BIGINT AS oos_count,
           coalesce(sum(hole_count), 0)::BIGINT AS hole_count, count(*) AS report_count
    FROM active_reports JOIN report_rates USING (report_id)
    WHERE completed AND store_id IS NOT NULL AND store_planogram_id IS NOT NULL AND section_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY oos_count DESC, store_planogram_id, section_id) AS position,
       * EXCLUDE (store_id)
FROM sections WHERE oos_count > 0 QUALIFY position <= 10
