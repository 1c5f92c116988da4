-- uses: active_reports
WITH sections AS (
    SELECT id AS planogram_id, unnest(sections) AS section FROM planograms
), products AS (
    SELECT planogram_id, section.id AS section_id, unnest(section.products) AS product FROM sections
), flagged AS (
    SELECT s.id AS scan_id, r.section_id, r.section_name, r.report_id, EXISTS (
        SELECT 1 FROM store_planograms sp JOIN products p USING (planogram_id)
        WHERE sp.id = r.store_planogram_id AND p.section_id = r.section_id
          AND (p.product.action ILIKE '%additional%' OR p.product.merch_method ILIKE '%additional%')
    ) AS is_additional_section
    FROM scans s LEFT JOIN active_reports r ON r.scan_id = s.id
)
SELECT scan_id, section_id, section_name, is_additional_section, count(report_id) AS report_count
FROM flagged GROUP BY ALL
