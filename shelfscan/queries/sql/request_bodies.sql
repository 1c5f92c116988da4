-- Each scan's parsed request, whether it has the wrapper key, and its body if that is an object.
WITH parsed AS (
    SELECT id AS scan_id, provided_values, try_cast(provided_values AS JSON) AS document,
           json_exists(document, '$._raw_data') AS wrapped,
           if(wrapped, json_extract(document, '$._raw_data'), document) AS inner_value
    FROM scans
)
SELECT *, CASE WHEN json_type(inner_value) = 'OBJECT' THEN inner_value END AS body FROM parsed
