SELECT f.file_name, f.arrived_at, if(c.file_name IS NULL, 'timed_out', 'ready') AS status, c.file_name AS control_file,
    if(c.file_name IS NULL, NULL, greatest(f.arrived_at, c.arrived_at)) AS ready_at
FROM landing_files f
LEFT JOIN (SELECT * FROM landing_files WHERE folder = 'control' AND right(file_name, 4) IN ('.TXT', '.txt')) c
    ON left(c.file_name, -4) = 'FECH' || split_part(f.file_name, '.', 1)
    AND c.arrived_at BETWEEN f.arrived_at - INTERVAL 12 HOUR AND f.arrived_at + INTERVAL 12 HOUR
WHERE f.folder = 'feed' AND right(f.file_name, 4) IN ('.csv', '.CSV')
QUALIFY row_number() OVER (PARTITION BY f.file_name ORDER BY c.arrived_at, c.file_name) = 1
