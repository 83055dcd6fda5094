SELECT file_name, nullif(tp_mov, '') AS tp_mov, count(*) AS lines, min(id) AS first_id, max(id) AS last_id,
    count(*) - count(nullif(resto, '')) AS null_records, coalesce(sum(length(resto)), 0)::BIGINT AS characters
FROM feed_file_lines
WHERE NOT regexp_matches(concat(tp_mov, resto), '[\r\n]') AND NOT contains(coalesce(tp_mov, ''), '^')
GROUP BY 1, 2
