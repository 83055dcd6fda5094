WITH files AS (
    SELECT file_name, transfer_date,
        (SELECT count(*) FROM control_entries e WHERE e.file_name = f.file_name) AS entries,
        (SELECT count(*) FROM unconfirmed_counts u WHERE u.file_name = f.file_name) AS counts,
        (SELECT count(*) FROM unconfirmed_amounts u WHERE u.file_name = f.file_name) AS amounts
    FROM accepted_files f
)
SELECT file_name, transfer_date, entries AS control_entries,
    if(entries > 0, counts, NULL) AS count_mismatches, if(entries > 0, amounts, NULL) AS amount_mismatches,
    CASE WHEN entries = 0 THEN 'unchecked' WHEN counts + amounts > 0 THEN 'failed' ELSE 'ok' END AS status
FROM files
