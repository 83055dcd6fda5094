SELECT transfer_date AS fec_archivo, 20 AS cve_tabladm, 1 AS cve_carga, stem AS nom_archivo,
    sum(cases)::BIGINT AS reg_totales, sum(cases)::BIGINT AS reg_insertados,
    0::BIGINT AS reg_actualizados, 0::BIGINT AS reg_borrados, 0::BIGINT AS reg_descartados,
    1 AS cve_estatuscarga, 1 AS cve_origen, 1 AS tipo_carga, NULL::BIGINT AS reg_ignorados,
    NULL::VARCHAR AS futuro1, NULL::VARCHAR AS futuro2, NULL::VARCHAR AS futuro3, NULL::VARCHAR AS futuro4,
    NULL::VARCHAR AS futuro5, NULL::VARCHAR AS futuro6, NULL::VARCHAR AS futuro7
FROM pending_files JOIN loaded USING (file_name, transfer_date)
WHERE record_type NOT IN ('04', '08')
GROUP BY file_name, stem, transfer_date
