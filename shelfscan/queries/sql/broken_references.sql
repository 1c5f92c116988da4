WITH stores AS (SELECT id FROM master_data WHERE kind = 'store'),
categories AS (SELECT id FROM master_data WHERE kind = 'category'),
links(link, ids, dangling) AS (
    SELECT 'scans.store_id', list(store_id),
           list(store_id) FILTER (store_id NOT IN (SELECT id FROM stores))
    FROM scans
    UNION ALL
    SELECT 'scans.selected_category_id', list(selected_category_id),
           list(selected_category_id) FILTER (selected_category_id NOT IN (SELECT id FROM categories))
    FROM scans
    UNION ALL
    SELECT 'planograms.category_id', list(category_id),
           list(category_id) FILTER (category_id NOT IN (SELECT id FROM categories))
    FROM planograms
    UNION ALL
    SELECT 'scans.active_realogram_id', list(active_realogram_id),
           list(active_realogram_id) FILTER (active_realogram_id NOT IN (SELECT realogram_id FROM realogram_bays))
    FROM scans
    UNION ALL
    SELECT 'compliance_reports.realogram_id', list(realogram_id),
           list(realogram_id) FILTER (realogram_id NOT IN (SELECT realogram_id FROM realogram_bays))
    FROM compliance_reports
    UNION ALL
    SELECT 'compliance_reports.store_planogram_id', list(store_planogram_id),
           list(store_planogram_id) FILTER (store_planogram_id NOT IN (SELECT id FROM store_planograms))
    FROM compliance_reports
    UNION ALL
    SELECT 'daily_compliance.store_planogram_id', list(store_planogram_id),
           list(store_planogram_id) FILTER (store_planogram_id NOT IN (SELECT id FROM store_planograms))
    FROM daily_compliance
    UNION ALL
    SELECT 'majority_logs.store_planogram_id', list(store_planogram_id),
           list(store_planogram_id) FILTER (store_planogram_id NOT IN (SELECT id FROM store_planograms))
    FROM majority_logs
    UNION ALL
    SELECT 'compliance_reports.planogram_id', list(planogram_id),
           list(planogram_id) FILTER (planogram_id NOT IN (SELECT id FROM planograms))
    FROM compliance_reports
    UNION ALL
    SELECT 'store_planograms.planogram_id', list(planogram_id),
           list(planogram_id) FILTER (planogram_id NOT IN (SELECT id FROM planograms))
    FROM store_planograms
    UNION ALL
    SELECT 'scan_files.scan_id', list(scan_id),
           list(scan_id) FILTER (scan_id NOT IN (SELECT id FROM scans))
    FROM scan_files
    UNION ALL
    SELECT 'scan_files.file_id', list(file_id),
           list(file_id) FILTER (file_id NOT IN (SELECT file_id FROM image_files))
    FROM scan_files
)
SELECT link, coalesce(len(ids), 0) AS row_count, coalesce(len(ids) - list_count(ids), 0) AS null_rows,
       coalesce(list_count(dangling), 0) AS dangling_rows, coalesce(list_unique(dangling), 0)::BIGINT AS dangling_ids
FROM links
