SELECT file_name, id + 1 AS first_missing, lead(id) OVER file - 1 AS last_missing,
    lead(id) OVER file - id - 1 AS missing_lines, tp_mov AS type_before, lead(tp_mov) OVER file AS type_after
FROM feed_file_lines
WINDOW file AS (PARTITION BY file_name ORDER BY id)
QUALIFY missing_lines > 0
