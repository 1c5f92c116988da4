-- What the stream that matches scans with reports comes to.
-- uses: active_reports
SELECT s.id AS scan_id, count(report_id) AS report_count, min(report_id) AS first_report_id,
       arg_min(coalesce(compliance_rate, 0), report_id) AS pog_percentage,
       CASE WHEN count(report_id) > 0 THEN 'ready' WHEN s.status = 'done' AND s.has_report THEN 'overdue'
            ELSE 'waiting' END AS state
FROM scans s LEFT JOIN active_reports r ON r.scan_id = s.id
GROUP BY s.id, s.status, s.has_report
