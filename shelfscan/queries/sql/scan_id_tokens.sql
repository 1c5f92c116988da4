WITH lists AS (
    SELECT run_id, list_filter(
        list_transform(string_split(scan_ids, ','), lambda p: trim(p, E' \t\r\n')), lambda p: p <> '') AS tokens
    FROM copy_runs
), pieces AS (
    SELECT run_id, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token FROM lists
), numbers AS (
    SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN try_cast(token AS BIGINT) END AS n FROM pieces
)
SELECT run_id, position, token, CASE WHEN n > 0 THEN n END AS scan_id,
       CASE WHEN n IS NULL THEN 'not_integer' WHEN n <= 0 THEN 'not_positive' END AS problem
FROM numbers
