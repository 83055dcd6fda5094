SELECT file_name, folder, normal_name, count(*) OVER (PARTITION BY folder, normal_name) AS same_name,
    row_number() OVER (PARTITION BY folder, normal_name ORDER BY arrived_at, file_name) = 1 AS is_first
FROM (
    SELECT *,
        translate(file_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ áéíóúüñÁÉÍÓÚÜÑ', 'abcdefghijklmnopqrstuvwxyz_aeiouunaeiouun')
            AS normal_name
    FROM landing_files
)
