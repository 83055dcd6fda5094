SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY id) AS row_no
FROM feed_file_lines QUALIFY row_no <= 100
