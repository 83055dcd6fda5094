SELECT file_name, id, payment_id, record_type, transfer_date, day_seq, bank, carried_folio AS folio, employer,
    tax_id, period, nss, worker_tax_id, person_id, loan_no, loan_start, movement_count, worker_name, salary,
    worker_type, short_week, days, sick_days, absent_days, fixed_fee, excess_fee, cash_benefit, retiree_medical,
    work_risk, disability, nursery, surcharges, bim_days, bim_sick_days, bim_absent_days, retirement,
    retirement_surcharges, old_age_employer, old_age_worker, old_age_surcharges, voluntary, housing, loan_repayment,
    share_excess, share_cash, share_medical, share_disability, share_old_age, municipality, housing_target,
    housing_billed, loan_billed, match_code, employer_key, modality, check_digit, result, diag_1, diag_2, diag_3,
    pay_date, '1' AS origin
FROM worker_records JOIN pays USING (file_name, id)
