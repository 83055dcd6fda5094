SELECT period, bank,
    CASE
        WHEN delay <= 0 THEN 'on_time'
        WHEN delay <= 30 THEN '1_30'
        WHEN delay <= 60 THEN '31_60'
        WHEN delay <= 90 THEN '61_90'
        WHEN delay > 90 THEN 'over_90'
        ELSE 'unknown' END AS bucket,
    count(*) AS settlements, sum(main_amount)::DECIMAL(28, 2) AS main_amount,
    sum(pension_amount)::DECIMAL(28, 2) AS pension_amount, max(delay)::INTEGER AS max_delay
FROM (
    SELECT period, bank, main_amount, pension_amount, max(pay_date - due_date) AS delay
    FROM validation_records JOIN pays USING (file_name, id)
    GROUP BY file_name, id, period, bank, main_amount, pension_amount
)
GROUP BY 1, 2, 3
