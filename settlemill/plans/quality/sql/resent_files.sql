WITH copies AS (
    SELECT file_name, transfer_date, day_seq,
        first(file_name) OVER (PARTITION BY transfer_date, day_seq ORDER BY arrived_at NULLS LAST, file_name)
            AS original_name
    FROM accepted_files LEFT JOIN landing_files USING (file_name)
    QUALIFY file_name <> original_name
),
surplus AS (
    SELECT file_name, sum(weight) AS times
    FROM (
        SELECT file_name, tp_mov, resto, 1 AS weight FROM copies JOIN feed_lines USING (file_name)
        UNION ALL
        SELECT copies.file_name, tp_mov, resto, -1 FROM copies JOIN feed_lines ON feed_lines.file_name = original_name
    )
    GROUP BY file_name, tp_mov, resto
)
SELECT file_name, original_name, transfer_date, day_seq, sum(greatest(times, 0))::BIGINT AS only_in_copy,
    sum(greatest(-times, 0))::BIGINT AS only_in_original, bool_and(times = 0) AS same_content
FROM copies JOIN surplus USING (file_name)
GROUP BY file_name, original_name, transfer_date, day_seq
