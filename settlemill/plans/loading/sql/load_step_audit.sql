WITH files AS (
    SELECT file_name, count(id) AS lines
    FROM (
        SELECT file_name, id FROM feed_file_lines
        UNION ALL
        SELECT file_name, NULL FROM landing_files WHERE folder = 'feed' AND right(file_name, 4) IN ('.csv', '.CSV')
    ) GROUP BY file_name
),
writes AS (
    SELECT file_name, target, (
        SELECT count(*) FROM loaded_rows r WHERE r.file_name = f.file_name AND replace(r.record_type, '08', '07') = target
    ) AS written
    FROM accepted_files f, unnest(['00', '01', '02', '03', '04', '05', '06', '07', '09', '10', '11']) t(target)
),
steps(file_name, step, record_type, row_count, error_id) AS (
    SELECT file_name, 'read', NULL, lines, if(stem IS NULL, '2.2', '0') FROM files LEFT JOIN accepted_files USING (file_name)
    UNION ALL
    SELECT NULL, 'read', NULL, 0, '3.2' WHERE NOT EXISTS (SELECT 1 FROM files)
    UNION ALL
    SELECT file_name, 'history', target, written, '0' FROM writes
    UNION ALL
    SELECT file_name, 'staging', target, written, '0' FROM writes WHERE target > '01'
    UNION ALL
    SELECT file_name, 'control', NULL, count(record_type), if(count(record_type) = 0, '1.0', '0')
    FROM accepted_files LEFT JOIN control_entries USING (file_name) GROUP BY file_name
    UNION ALL
    SELECT file_name, 'log', NULL, 1, '0' FROM accepted_files
)
SELECT *, if(error_id = '0', 'OK', 'ERROR') AS status FROM steps
