-- The hosts, paths and fitting rules of url_verdicts, for DuckDB.
WITH urls AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path, translate(
        coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
),
rules(ending, start) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path, arg_max(ending || start, length(ending || start)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || ending) AND starts_with(path, start)
GROUP BY page_id, host, path
