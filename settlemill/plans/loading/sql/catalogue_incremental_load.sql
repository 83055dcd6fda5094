WITH targets(table_name, record_types) AS (
    VALUES ('lot_headers', ['00']), ('bank_headers', ['01']), ('employer_headers', ['02']), ('worker_details', ['03']),
        ('incidences', ['04']), ('employer_summaries', ['05']), ('validations', ['06']), ('payments', ['07', '08']),
        ('pay_date_totals', ['09']), ('bank_totals', ['10']), ('lot_totals', ['11'])
),
loads AS (
    SELECT file_name,
        CASE WHEN arrived_at < '2024-02-10' THEN 1 WHEN arrived_at < '2024-12-20' THEN 2 ELSE 3 END AS loaded_in
    FROM accepted_files LEFT JOIN landing_files USING (file_name)
    QUALIFY loaded_in = min(loaded_in) OVER (PARTITION BY stem, transfer_date)
)
SELECT run_no, table_name, coalesce(sum(cases), 0)::BIGINT AS table_rows, count(DISTINCT file_name) AS files,
    coalesce(sum(cases) FILTER (loaded_in = run_no), 0)::BIGINT AS new_rows,
    coalesce(sum(main), 0)::DECIMAL(28, 2) AS main
FROM (SELECT * FROM targets, unnest([1, 2, 3]) runs(run_no))
LEFT JOIN (SELECT * FROM loaded JOIN loads USING (file_name)) ON loaded_in <= run_no AND record_type IN record_types
GROUP BY run_no, table_name
