SELECT v.file_name, v.id, v.employer, v.period, v.folio, count(p.id) AS payments,
    any_value(v.main_amount + v.pension_amount + v.housing_amount + v.loan_amount)::DECIMAL(28, 2) AS owed,
    coalesce(sum(p.main_amount + p.pension_amount + p.housing_amount + p.loan_amount), 0)::DECIMAL(28, 2) AS paid,
    CASE
        WHEN payments = 0 THEN 'unpaid'
        WHEN paid < owed THEN 'short'
        WHEN paid > owed THEN 'over'
        WHEN any_value(v.main_amount) <> sum(p.main_amount) OR any_value(v.pension_amount) <> sum(p.pension_amount)
            OR any_value(v.housing_amount) <> sum(p.housing_amount) OR any_value(v.loan_amount) <> sum(p.loan_amount)
            THEN 'misallocated'
        ELSE 'balanced' END AS status
FROM validation_records v
LEFT JOIN pays USING (file_name, id)
LEFT JOIN payment_records p ON p.file_name = v.file_name AND p.id = payment_id
GROUP BY v.file_name, v.id, v.employer, v.period, v.folio
