WITH earlier AS (
    SELECT file_name, 1 AS workers, 0 AS payments, 0 AS main FROM worker_history
    UNION ALL SELECT file_name, 0, 1, main_amount FROM payment_history
),
afterwards AS (
    SELECT * FROM earlier ANTI JOIN pending_files USING (file_name)
    UNION ALL SELECT file_name, 0, 0, 0 FROM accepted_files
    UNION ALL SELECT file_name, cases, 0, 0 FROM loaded SEMI JOIN pending_files USING (file_name)
    WHERE record_type = '03'
    UNION ALL SELECT file_name, 0, cases, main FROM loaded SEMI JOIN pending_files USING (file_name)
    WHERE record_type IN ('07', '08')
)
SELECT file_name,
    CASE
        WHEN file_name NOT IN (SELECT file_name FROM accepted_files) THEN 'untouched'
        WHEN file_name NOT IN (SELECT file_name FROM pending_files) THEN 'skipped'
        WHEN file_name IN (SELECT file_name FROM earlier) THEN 'reloaded'
        ELSE 'loaded' END AS action,
    sum(workers)::BIGINT AS worker_rows, sum(payments)::BIGINT AS payment_rows,
    coalesce(sum(main), 0)::DECIMAL(28, 2) AS main_amount
FROM afterwards GROUP BY file_name
