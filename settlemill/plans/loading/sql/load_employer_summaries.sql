SELECT file_name, id, payment_id, record_type, transfer_date, day_seq, bank, employer, tax_id, period, folio,
    update_rate, surcharge_rate, fixed_fee, excess_fee, cash_benefit, retiree_medical, work_risk, disability,
    nursery, branch_subtotal, branch_update, branch_surcharges, retirement, old_age, pension_subtotal,
    pension_update, pension_surcharges, voluntary, housing, housing_with_loan, loan_repayment, housing_update,
    housing_surcharges, complementary, employer_key, modality, check_digit, result, diag_1, diag_2, diag_3,
    pay_date, 0::DECIMAL(18, 2) AS fine_main, 0::DECIMAL(18, 2) AS fine_main_update,
    0::DECIMAL(18, 2) AS fine_pension, 0::DECIMAL(18, 2) AS fine_pension_update, '1' AS origin
FROM summary_records JOIN pays USING (file_name, id)
