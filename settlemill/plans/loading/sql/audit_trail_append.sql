SELECT id, left(db_table, 2) AS layer, split_part(db_table, '.', 2) AS table_name,
    process_name || '-' || table_name AS process_label, user_name, run_started_at, started_at, ended_at, row_count,
    try_cast(regexp_extract(code, '^\d') AS INTEGER) AS error_class,
    if(detail = '', '', substring(message || '-' || detail, 1, 149)) AS error_message,
    if(detail = '', 'OK', 'ERROR') AS status
FROM step_outcomes JOIN error_codes ON error_id = code
WHERE contains(db_table, '.') AND left(db_table, 2) IN ('lt', 'te')
