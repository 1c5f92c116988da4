-- uses: planogram_confusions
WITH RECURSIVE links(a, b) AS (
    SELECT source_planogram_name, target_planogram_name FROM planogram_confusions
    UNION SELECT target_planogram_name, source_planogram_name FROM planogram_confusions
), reach(a, b) AS (
    SELECT a, a FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
), members AS (
    SELECT a AS planogram_name, min(b) AS group_name, count(*) AS group_size FROM reach GROUP BY a
), totals AS (
    SELECT group_name, sum(pair_count)::BIGINT AS group_confusions
    FROM members JOIN planogram_confusions ON source_planogram_name = planogram_name GROUP BY group_name
)
SELECT planogram_name, group_name, group_size, group_confusions FROM members JOIN totals USING (group_name)
