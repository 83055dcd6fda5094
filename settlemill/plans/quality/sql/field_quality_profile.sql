-- A run is fields of one form and length that follow each other from a start position.
WITH runs (types, form, start, size, names) AS (
    VALUES
    ('00 01 09 10 11', 'date', 15, 8, 'record_date'),
    ('02', 'digits', 189, 7, 'risk_premium'),
    ('02', 'digits', 247, 2, 'housing_pct'),
    ('02', 'digits', 251, 7, 'total_days'),
    ('02', 'digits', 258, 9, 'worker_count'),
    ('03', 'date', 83, 8, 'loan_start'),
    ('03', 'digits', 91, 2, 'movement_count'),
    ('03', 'digits', 143, 7, 'salary'),
    ('03', 'digits', 152, 2, 'days sick_days absent_days'),
    ('03', 'digits', 158, 7, 'fixed_fee excess_fee cash_benefit retiree_medical work_risk disability nursery'),
    ('03', 'digits', 207, 7, 'surcharges'),
    ('03', 'digits', 214, 2, 'bim_days bim_sick_days bim_absent_days'),
    ('03', 'digits', 220, 7, 'retirement retirement_surcharges old_age_employer old_age_worker old_age_surcharges'),
    ('03', 'digits', 255, 7, 'voluntary housing loan_repayment'),
    ('03', 'base62', 276, 3, 'share_excess share_cash share_medical share_disability share_old_age'),
    ('03', 'digits', 296, 7, 'housing_billed loan_billed'),
    ('05', 'digits', 37, 10, 'update_rate surcharge_rate'),
    ('05', 'digits', 57, 9, 'fixed_fee excess_fee cash_benefit retiree_medical work_risk disability nursery'),
    ('05', 'digits', 120, 11, 'branch_subtotal'),
    ('05', 'digits', 131, 9, 'branch_update branch_surcharges retirement old_age'),
    ('05', 'digits', 167, 11, 'pension_subtotal'),
    ('05', 'digits', 178, 9, 'pension_update pension_surcharges'),
    ('05', 'digits', 196, 11, 'voluntary'),
    ('05', 'digits', 207, 9, 'housing housing_with_loan loan_repayment housing_update housing_surcharges'),
    ('05', 'digits', 252, 9, 'complementary'),
    ('06', 'digits', 37, 10, 'rate_sum file_size'),
    ('06', 'date', 57, 8, 'due_date'),
    ('06', 'digits', 65, 2, 'disks'),
    ('06', 'digits', 71, 12, 'main_amount pension_amount housing_amount loan_amount'),
    ('06', 'digits', 138, 9, 'refund_1 refund_2 refund_3 refund_4 refund_5 refund_6 refund_7 refund_8 refund_9'),
    ('06', 'digits', 219, 9, 'refund_10 refund_11'),
    ('06', 'digits', 270, 3, 'absence_factor'),
    ('07 08', 'date', 35, 8, 'pay_date pension_value_date main_value_date'),
    ('07 08', 'digits', 59, 12, 'main_amount pension_amount housing_amount loan_amount'),
    ('09', 'date', 23, 8, 'pay_date pension_value_date main_value_date'),
    ('09', 'digits', 47, 10, 'r06_count'),
    ('09', 'digits', 57, 14, 'r06_main r06_pension r06_housing r06_loan'),
    ('09', 'digits', 113, 10, 'r07_count'),
    ('09', 'digits', 123, 14, 'r07_main r07_pension r07_housing r07_loan'),
    ('09', 'digits', 179, 10, 'r08_count'),
    ('09', 'digits', 189, 14, 'r08_main r08_pension r08_housing r08_loan'),
    ('10 11', 'digits', 26, 10, 'r06_count'),
    ('10 11', 'digits', 36, 14, 'r06_main r06_pension r06_housing r06_loan'),
    ('10 11', 'digits', 92, 10, 'r07_count'),
    ('10 11', 'digits', 102, 14, 'r07_main r07_pension r07_housing r07_loan'),
    ('10 11', 'digits', 158, 10, 'r08_count'),
    ('10 11', 'digits', 168, 14, 'r08_main r08_pension r08_housing r08_loan'),
    ('10', 'digits', 224, 7, 'pay_date_count'),
    ('11', 'digits', 224, 7, 'record_count settlement_count electronic_count paper_count bank_count bank_total_count')
),
fields AS (
    SELECT tp_mov, form, size, unnest(names) AS field, start + size * unnest(range(len(names))) AS place
    FROM (SELECT * REPLACE (string_split(names, ' ') AS names), unnest(string_split(types, ' ')) AS tp_mov FROM runs)
)
SELECT record_type, field, count(*) AS records, count(*) FILTER (@code(place, size) IS NULL) AS blank,
    count(@code(place, size)) FILTER (
        CASE form
            WHEN 'digits' THEN @count(place, size) IS NULL
            WHEN 'date' THEN @date(place, size) IS NULL
            ELSE NOT regexp_full_match(@raw(place, size), '[0-9A-Za-z]{3}') END
    ) AS unreadable
FROM records JOIN fields USING (tp_mov)
GROUP BY record_type, field
