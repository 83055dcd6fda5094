SELECT file_name, id, slot_no, payment_id,
    row_number() OVER (PARTITION BY file_name ORDER BY id, slot_no, payment_id) AS sequence_no, record_type,
    transfer_date, day_seq, bank, carried_folio AS folio, nss, movement_type, movement_date, leave_folio, days,
    salary, employer, employer_key, modality, check_digit, result, diag_1, diag_2, diag_3, pay_date, '1' AS origin
FROM loaded_slots
