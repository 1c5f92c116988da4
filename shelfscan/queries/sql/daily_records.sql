-- The distinct daily records that have a store planogram and a date, with null in place of NaN.
SELECT store_planogram_id, compliance_date, if(isnan(pre_compliance), NULL, pre_compliance) AS pre_pog,
       if(isnan(post_compliance), NULL, post_compliance) AS post_pog, if(isnan(pre_osa), NULL, pre_osa) AS pre_osa,
       if(isnan(post_osa), NULL, post_osa) AS post_osa
FROM (SELECT DISTINCT * FROM daily_compliance)
WHERE store_planogram_id IS NOT NULL AND compliance_date IS NOT NULL
