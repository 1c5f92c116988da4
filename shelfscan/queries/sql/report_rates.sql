-- The values in each report's rates document: 0 without the key, null for a value of the wrong kind.
WITH documents AS (
    SELECT id, try_cast(compliance_rates AS JSON) AS document FROM compliance_reports
), objects AS (
    SELECT id, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS rates FROM documents
), numbers AS (
    SELECT id, rates, list_transform(['osa', 'correct', 'wandering', 'missing', 'empty'], lambda k:
        CASE WHEN json_type(rates, '$.' || k) IS NULL THEN 0
             WHEN json_type(rates, '$.' || k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(rates, '$.' || k)::DOUBLE END) AS n
    FROM objects
)
SELECT id AS report_id, CASE WHEN len(json_keys(rates)) > 0 THEN rates::VARCHAR END AS compliance_rates_json,
       n[1] AS osa_percentage,
       CASE WHEN n[2] = floor(n[2]) THEN try_cast(n[2] AS BIGINT) END AS ok_count,
       CASE WHEN n[3] = floor(n[3]) THEN try_cast(n[3] AS BIGINT) END AS wandering_count,
       CASE WHEN n[4] = floor(n[4]) THEN try_cast(n[4] AS BIGINT) END AS oos_count,
       CASE WHEN n[5] = floor(n[5]) THEN try_cast(n[5] AS BIGINT) END AS hole_count
FROM numbers
