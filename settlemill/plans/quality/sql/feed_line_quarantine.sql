SELECT * FROM (
    SELECT file_name, id, tp_mov, length(resto)::INTEGER AS record_length,
        CASE
            WHEN transfer_date IS NULL THEN 'file_rejected'
            WHEN NOT regexp_full_match(coalesce(tp_mov, ''), '0[0-9]|1[01]') THEN 'unknown_type'
            WHEN resto IS NULL THEN 'null_record'
            WHEN length(resto) < 348 THEN 'short_record'
            WHEN length(resto) > 348 THEN 'long_record'
            WHEN tp_mov = lag(tp_mov) OVER file AND resto = lag(resto) OVER file THEN 'repeated_record' END AS reason
    FROM feed_file_lines LEFT JOIN accepted_files USING (file_name)
    WINDOW file AS (PARTITION BY file_name ORDER BY id)
)
WHERE reason IS NOT NULL
