SELECT * EXCLUDE (processed_at), false AS reloaded FROM payment_history ANTI JOIN accepted_files USING (file_name)
UNION ALL
SELECT employer, period, folio, bank, record_type, pay_date, main_amount, pension_amount, housing_amount,
    loan_amount, transfer_date, day_seq, file_name, true
FROM payment_records
