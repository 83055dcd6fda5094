SELECT @date(35, 8) AS pay_date, tp_mov AS record_type, count(*) AS payments,
    sum(@money(59, 12))::DECIMAL(28, 2) AS main_amount, sum(@money(71, 12))::DECIMAL(28, 2) AS pension_amount,
    sum(@money(83, 12))::DECIMAL(28, 2) AS housing_amount, sum(@money(95, 12))::DECIMAL(28, 2) AS loan_amount
FROM feed_file_lines WHERE tp_mov IN ('07', '08')
GROUP BY 1, 2
