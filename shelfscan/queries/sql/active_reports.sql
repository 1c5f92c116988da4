-- Each scan with each report of its active realogram, if that realogram exists.
SELECT s.id AS scan_id, s.store_id, s.created_at, s.selected_category_id,
       coalesce(s.status = 'done' AND s.has_report, false) AS completed, r.id AS report_id, r.* EXCLUDE (id)
FROM scans s
JOIN compliance_reports r ON r.realogram_id = s.active_realogram_id
WHERE r.realogram_id IN (SELECT realogram_id FROM realogram_bays)
