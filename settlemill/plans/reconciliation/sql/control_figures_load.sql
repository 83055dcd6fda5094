SELECT DISTINCT split_part(control_file, '.', 1) AS control_stem,
    nullif(tipo_registro, '') || nullif(casos, '') || nullif(cuatro_ramos, '') || nullif(act_recargos, '')
        || nullif(rcv, '') || nullif(act_recargos_rcv, '') || nullif(status, '') AS joined_line,
    nullif(trim(tipo_registro, ' '), '') AS type_code,
    record_type, cases, main, extra, pension, pension_extra, nullif(status, '') AS status
FROM control_readings WHERE right(control_file, 4) IN ('.txt', '.TXT')
