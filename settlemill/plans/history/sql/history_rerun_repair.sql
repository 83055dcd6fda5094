WITH earlier AS (
    SELECT file_name, count(DISTINCT processed_at) AS runs, count(*) AS rows_before,
        count(*) FILTER (processed_at < last_run) AS stale_removed
    FROM (SELECT *, max(processed_at) OVER (PARTITION BY file_name) AS last_run FROM worker_history)
    GROUP BY file_name
)
SELECT file_name, runs, rows_before, stale_removed, rows_before - stale_removed - count(*) AS repeats_removed,
    count(*) AS rows_after, coalesce(sum(salary), 0)::DECIMAL(28, 2) AS salary_after
FROM earlier JOIN standing_workers USING (file_name)
GROUP BY file_name, runs, rows_before, stale_removed
