WITH totals AS (SELECT *, @date(23, 8) AS pay_date FROM total_records WHERE tp_mov = '09'),
sides (file_name, lot_no, bank, pay_date, payment_type, s_count, s_main, s_pension, f_count, f_main, f_pension) AS (
    SELECT file_name, lot_no, bank, pay_date, '07', coalesce(r07_count, 0), r07_main, r07_pension, 0, 0, 0 FROM totals
    UNION ALL
    SELECT file_name, lot_no, bank, pay_date, '08', coalesce(r08_count, 0), r08_main, r08_pension, 0, 0, 0 FROM totals
    UNION ALL
    SELECT file_name, lot_no, bank, pay_date, tp_mov, 0, 0, 0, 1, main_amount, pension_amount FROM payment_records
)
SELECT file_name, lot_no, bank, pay_date, payment_type,
    sum(s_count)::BIGINT AS stated_count, sum(f_count)::BIGINT AS found_count,
    sum(s_main)::DECIMAL(28, 2) AS stated_main, sum(f_main)::DECIMAL(28, 2) AS found_main,
    sum(s_pension)::DECIMAL(28, 2) AS stated_pension, sum(f_pension)::DECIMAL(28, 2) AS found_pension
FROM sides
GROUP BY file_name, lot_no, bank, pay_date, payment_type
HAVING stated_count <> found_count OR stated_main <> found_main OR stated_pension <> found_pension
