SELECT file_name, count(*) AS lines, count(*) FILTER (tp_mov = '00') AS lots,
    split_part(file_name, '.', 1) AS stem, 'FECH' || split_part(file_name, '.', 1) AS control_stem,
    transfer_date IS NOT NULL AS accepted, transfer_date, day_seq,
    strftime(transfer_date, '%Y-%m') AS backup_month, strftime(transfer_date, '%Y') AS load_year,
    strftime(transfer_date, 'LIQ%Y%m%d') AS archive_name,
    first(@code(7, 3) ORDER BY id) FILTER (tp_mov = '01' AND transfer_date IS NOT NULL) AS first_bank
FROM feed_lines LEFT JOIN accepted_files USING (file_name)
GROUP BY file_name, transfer_date, day_seq
