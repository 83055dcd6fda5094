SELECT file_name, id, record_type, transfer_date, day_seq, bank, service, branch_office, employer, employer_key,
    modality, check_digit, info_flag, folio, period, pay_date, pension_value_date, main_value_date, main_amount,
    pension_amount, housing_amount, loan_amount, result, diag_1, diag_2, diag_3
FROM payment_records
