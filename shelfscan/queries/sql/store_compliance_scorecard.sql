-- uses: daily_records
SELECT sp.store_id, date_trunc('month', compliance_date)::DATE AS month, m.name AS store_name,
       count(*) AS row_count, count(DISTINCT sp.id) AS store_planogram_count, avg(d.pre_pog) AS pre_pog,
       avg(d.post_pog) AS post_pog, avg(d.pre_osa) AS pre_osa, avg(d.post_osa) AS post_osa,
       count(*) FILTER (d.post_pog > d.pre_pog) AS improved_rows
FROM daily_records d
JOIN store_planograms sp ON sp.id = d.store_planogram_id AND sp.store_id IS NOT NULL
LEFT JOIN master_data m ON m.kind = 'store' AND m.id = sp.store_id
GROUP BY ALL
