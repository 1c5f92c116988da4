-- uses: active_reports, report_rates
WITH latest AS (
    SELECT DISTINCT ON (store_planogram_id, section_id) store_planogram_id, section_id, scan_id,
           created_at AS scanned_at, report_id AS compliance_report_id, compliance_rate, oos_count
    FROM active_reports JOIN report_rates USING (report_id)
    WHERE completed AND created_at IS NOT NULL AND store_planogram_id IS NOT NULL AND section_id IS NOT NULL
    ORDER BY store_planogram_id, section_id, created_at DESC, scan_id DESC, report_id DESC
)
SELECT *, (max(scanned_at::DATE) OVER () - scanned_at::DATE)::INTEGER AS age_days FROM latest
