-- uses: scan_facts_enriched
SELECT count(*) AS row_count, count(DISTINCT scan_id) AS scan_count, count(DISTINCT section_id) AS section_count,
       count(*) FILTER (is_additional_section) AS additional_rows
FROM scan_facts_enriched
