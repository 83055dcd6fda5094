SELECT file_name, id, record_type, transfer_date, day_seq, service, operation, origin_type, origin_entity,
    target_type, target_entity, record_date, @code(23, 3) AS record_seq, @code(26, 2) AS reception_mode,
    @code(28, 3) AS software_version, result, diag_1, diag_2, diag_3
FROM envelope_records WHERE tp_mov = '01'
