WITH failed AS (
    SELECT *,
        started_at > lag(started_at) OVER (PARTITION BY process_name ORDER BY started_at) + INTERVAL 30 MINUTE AS starts
    FROM step_outcomes WHERE detail <> ''
)
SELECT process_name, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS failures, min(id) AS first_id
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY process_name ORDER BY started_at) AS burst FROM failed)
GROUP BY process_name, burst
