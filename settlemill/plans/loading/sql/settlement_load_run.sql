WITH files AS (
    SELECT file_name, transfer_date, file_name IN (SELECT file_name FROM control_entries) AS checked,
        (SELECT count(*) FROM unconfirmed_counts u WHERE u.file_name = landed.file_name) AS counts,
        (SELECT count(*) FROM unconfirmed_amounts u WHERE u.file_name = landed.file_name) AS amounts
    FROM (SELECT DISTINCT file_name FROM feed_lines) landed LEFT JOIN accepted_files USING (file_name)
),
sizes AS (
    SELECT file_name, sum(cases)::BIGINT AS rows_loaded,
        sum(cases) FILTER (record_type NOT IN ('04', '08'))::BIGINT AS total_records
    FROM loaded GROUP BY file_name
)
SELECT file_name,
    CASE
        WHEN right(file_name, 4) NOT IN ('.csv', '.CSV') THEN 'ignored'
        WHEN transfer_date IS NULL THEN 'rejected'
        WHEN NOT checked THEN 'unchecked'
        WHEN counts > 0 OR amounts > 0 THEN 'failed'
        ELSE 'ok' END AS status,
    transfer_date, rows_loaded, total_records,
    if(checked, counts, NULL) AS count_mismatches, if(checked, amounts, NULL) AS amount_mismatches
FROM files LEFT JOIN sizes USING (file_name)
