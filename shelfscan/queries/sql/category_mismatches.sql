-- uses: scan_categories
WITH named AS (
    SELECT *, count(DISTINCT scan_id) OVER (PARTITION BY selected_category_name) AS selected_scans
    FROM scan_categories WHERE selected_category_name IS NOT NULL AND pog_category_name IS NOT NULL
)
SELECT selected_category_name, pog_category_name, count(*) AS report_count, count(DISTINCT scan_id) AS scan_count,
       selected_scans, scan_count / selected_scans AS share
FROM named WHERE selected_category_name <> pog_category_name
GROUP BY selected_category_name, pog_category_name, selected_scans
