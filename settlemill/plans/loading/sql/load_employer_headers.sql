SELECT file_name, id, payment_id, record_type, transfer_date, day_seq, bank, employer, tax_id, period, folio,
    employer_name, street, town, state, postcode, phone, risk_premium, risk_period, activity, delegation,
    subdelegation, wage_zone, housing_pct, subsidy_flag, contribution_type, total_days, worker_count, document_type,
    credit_no, employer_key, modality, check_digit, result, diag_1, diag_2, diag_3, pay_date, '1' AS origin
FROM employer_records JOIN pays USING (file_name, id)
