WITH counts AS (SELECT file_name, list(record_type ORDER BY record_type) AS types FROM unconfirmed_counts GROUP BY 1),
amounts AS (SELECT file_name, list(record_type ORDER BY record_type) AS types FROM unconfirmed_amounts GROUP BY 1)
SELECT file_name, transfer_date,
    if(counts.types IS NULL, 'passed', 'failed') AS count_status, coalesce(counts.types, []) AS count_failed_types,
    if(amounts.types IS NULL, 'passed', 'failed') AS amount_status, coalesce(amounts.types, []) AS amount_failed_types
FROM accepted_files
SEMI JOIN control_entries USING (file_name)
LEFT JOIN counts USING (file_name)
LEFT JOIN amounts USING (file_name)
