SELECT file_name, id, payment_id, record_type, transfer_date, day_seq, bank, employer, tax_id, period, folio,
    rate_sum, file_size, due_date, disks, software_version, main_amount, pension_amount, housing_amount,
    loan_amount, checksum, refund_1, refund_2, refund_3, refund_4, refund_5, refund_6, refund_7, refund_8, refund_9,
    refund_10, refund_11, factor_1, factor_2, factor_3, factor_4, factor_5, factor_6, factor_7, factor_8, factor_9,
    factor_10, factor_11, absence_factor, employer_key, modality, check_digit, result, diag_1, diag_2, diag_3,
    pay_date, '1' AS origin
FROM validation_records JOIN pays USING (file_name, id)
