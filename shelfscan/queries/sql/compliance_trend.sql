-- uses: daily_records
WITH days AS (
    SELECT store_planogram_id, compliance_date, avg(pre_pog) AS pre_pog, avg(post_pog) AS post_pog
    FROM daily_records GROUP BY ALL
)
SELECT d.*, week.*, previous.*
FROM days d
LEFT JOIN LATERAL (
    SELECT avg(x.pre_pog) AS week_pre_pog, count(x.pre_pog) AS week_days FROM days x
    WHERE x.store_planogram_id = d.store_planogram_id
      AND x.compliance_date BETWEEN d.compliance_date - 6 AND d.compliance_date) week ON true
LEFT JOIN LATERAL (
    SELECT x.compliance_date AS previous_date, x.post_pog AS previous_post_pog FROM days x
    WHERE x.store_planogram_id = d.store_planogram_id AND x.compliance_date < d.compliance_date
      AND x.post_pog IS NOT NULL
    ORDER BY x.compliance_date DESC LIMIT 1) previous ON true
