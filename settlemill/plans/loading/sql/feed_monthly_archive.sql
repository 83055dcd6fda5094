SELECT strftime(transfer_date, '%Y-%m') AS backup_month, count(DISTINCT file_name) AS files, count(*) AS lines,
    count(*) - count(resto) AS null_records, coalesce(sum(length(resto)), 0)::BIGINT AS characters,
    min(transfer_date) AS first_date, max(transfer_date) AS last_date
FROM feed_lines JOIN accepted_files USING (file_name)
GROUP BY 1
