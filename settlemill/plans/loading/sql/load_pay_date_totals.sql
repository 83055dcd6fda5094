SELECT file_name, id, record_type, transfer_date, day_seq, service, operation, origin_type, origin_entity,
    target_type, target_entity, record_date, @date(23, 8) AS pay_date, @date(31, 8) AS pension_value_date,
    @date(39, 8) AS main_value_date, r06_count, r06_main, r06_pension, r06_housing, r06_loan, r07_count, r07_main,
    r07_pension, r07_housing, r07_loan, r08_count, r08_main, r08_pension, r08_housing, r08_loan, result, diag_1,
    diag_2, diag_3
FROM total_records WHERE tp_mov = '09'
