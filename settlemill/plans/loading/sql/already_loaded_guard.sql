SELECT file_name, transfer_date, count(fec_archivo) AS date_loads,
    count(*) FILTER (nom_archivo = stem) AS file_loads,
    max(fec_carga_dm) FILTER (nom_archivo = stem) AS last_loaded_at, file_loads = 0 AS pending
FROM accepted_files LEFT JOIN done_loads ON fec_archivo = transfer_date
GROUP BY file_name, transfer_date
