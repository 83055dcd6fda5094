WITH reported AS (
    SELECT *, count(*) OVER (PARTITION BY month, db_table) AS steps
    FROM (SELECT DISTINCT * EXCLUDE (id), strftime(started_at, '%Y-%m') AS month FROM step_outcomes)
)
SELECT month, db_table, code, message, count(*) AS failures, count(DISTINCT file_name) AS files, steps,
    last(detail ORDER BY started_at, detail) AS last_detail
FROM reported LEFT JOIN error_codes ON error_id = code
WHERE detail <> ''
GROUP BY month, db_table, code, message, steps
