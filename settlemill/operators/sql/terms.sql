-- The terms that the definitions of the jobs share.
WITH
feed_file_lines AS (
    SELECT * FROM feed_lines WHERE right(file_name, 4) IN ('.csv', '.CSV')
),
accepted_files AS (
    SELECT file_name, @date(15, 8) AS transfer_date, @code(23, 3) AS day_seq, split_part(file_name, '.', 1) AS stem
    FROM (SELECT * FROM feed_file_lines QUALIFY id = min(id) OVER (PARTITION BY file_name))
    WHERE tp_mov = '00' AND @date(15, 8) IS NOT NULL
),
done_loads AS (
    SELECT * FROM load_log WHERE cve_tabladm = 20 AND cve_estatuscarga = 1
),
pending_files AS (
    SELECT * FROM accepted_files ANTI JOIN done_loads ON nom_archivo = stem AND fec_archivo = transfer_date
),
lines_in_lots AS (
    SELECT *, count(*) FILTER (tp_mov = '00') OVER (PARTITION BY file_name ORDER BY id) AS lot_no
    FROM feed_lines JOIN accepted_files USING (file_name)
),
carried_lines AS (
    SELECT *,
        nullif(last_value(if(tp_mov = '01', trim(@raw(7, 3), ' '), NULL) IGNORE NULLS) OVER lot, '') AS bank,
        nullif(last_value(if(tp_mov = '02', trim(@raw(31, 6), ' '), NULL) IGNORE NULLS) OVER lot, '') AS carried_folio,
        count(*) FILTER (tp_mov = '02') OVER lot AS group_no
    FROM lines_in_lots
    WINDOW lot AS (PARTITION BY file_name, lot_no ORDER BY id)
),
records AS (
    SELECT *, tp_mov AS record_type,
        @code(338, 2) AS result, @code(340, 3) AS diag_1, @code(343, 3) AS diag_2, @code(346, 3) AS diag_3
    FROM carried_lines WHERE regexp_full_match(tp_mov, '0[0-9]|1[01]')
),
envelope_records AS (
    SELECT *,
        @code(1, 2) AS service, @code(3, 2) AS operation, @code(5, 2) AS origin_type, @code(7, 3) AS origin_entity,
        @code(10, 2) AS target_type, @code(12, 3) AS target_entity, @date(15, 8) AS record_date
    FROM records WHERE tp_mov IN ('00', '01', '09', '10', '11')
),
settlement_records AS (
    SELECT *,
        @code(1, 8) AS employer_key, @code(9, 2) AS modality, @code(11, 1) AS check_digit
    FROM records WHERE tp_mov BETWEEN '02' AND '06'
),
employer_records AS (
    SELECT *,
        @text(1, 11) AS employer, @text(12, 13) AS tax_id, @code(25, 6) AS period, @code(31, 6) AS folio,
        @text(37, 50) AS employer_name, @text(87, 40) AS street, @text(127, 40) AS town, @code(167, 2) AS state,
        @text(169, 5) AS postcode, @text(174, 15) AS phone, @premium(189, 7) AS risk_premium,
        @code(196, 6) AS risk_period, @text(202, 40) AS activity, @office(242, 2) AS delegation,
        @office(244, 2) AS subdelegation, @code(246, 1) AS wage_zone, @tenths(247, 2) AS housing_pct,
        @code(249, 1) AS subsidy_flag, @code(250, 1) AS contribution_type, @count(251, 7) AS total_days,
        @count(258, 9) AS worker_count, @code(267, 2) AS document_type, @code(269, 9) AS credit_no
    FROM settlement_records WHERE tp_mov = '02'
),
worker_records AS (
    SELECT *,
        @code(1, 11) AS employer, @code(12, 13) AS tax_id, @code(25, 6) AS period, @code(31, 11) AS nss,
        @text(42, 13) AS worker_tax_id, @text(55, 18) AS person_id, @loan(73, 10) AS loan_no,
        coalesce(@date(83, 8), DATE '1900-01-01') AS loan_start, @count(91, 2) AS movement_count,
        @text(93, 50) AS worker_name, @money(143, 7) AS salary, @code(150, 1) AS worker_type,
        @code(151, 1) AS short_week, @count(152, 2) AS days, @count(154, 2) AS sick_days,
        @count(156, 2) AS absent_days, @money(158, 7) AS fixed_fee, @money(165, 7) AS excess_fee,
        @money(172, 7) AS cash_benefit, @money(179, 7) AS retiree_medical, @money(186, 7) AS work_risk,
        @money(193, 7) AS disability, @money(200, 7) AS nursery, @money(207, 7) AS surcharges,
        @count(214, 2) AS bim_days, @count(216, 2) AS bim_sick_days, @count(218, 2) AS bim_absent_days,
        @money(220, 7) AS retirement, @money(227, 7) AS retirement_surcharges, @money(234, 7) AS old_age_employer,
        @money(241, 7) AS old_age_worker, @money(248, 7) AS old_age_surcharges, @money(255, 7) AS voluntary,
        @money(262, 7) AS housing, @money(269, 7) AS loan_repayment, @base62(276, 3) AS share_excess,
        @base62(279, 3) AS share_cash, @base62(282, 3) AS share_medical, @base62(285, 3) AS share_disability,
        @base62(288, 3) AS share_old_age, @code(291, 3) AS municipality, @code(294, 2) AS housing_target,
        @money(296, 7) AS housing_billed, @money(303, 7) AS loan_billed, @code(310, 2) AS match_code
    FROM settlement_records WHERE tp_mov = '03'
),
slots AS (
    SELECT *, (place + 1)::INTEGER AS slot_no, @text(1, 11) AS employer,
        @text(12 + 38 * place, 11) AS nss, @text(23 + 38 * place, 2) AS movement_type,
        CASE WHEN coalesce(@text(25 + 38 * place, 8), '00000000') = '00000000' THEN DATE '9999-12-31'
            ELSE @date(25 + 38 * place, 8) END AS movement_date,
        coalesce(@text(33 + 38 * place, 8), '0') AS leave_folio, @littered_count(41 + 38 * place, 2) AS days,
        @money(43 + 38 * place, 7) AS salary
    FROM (SELECT *, unnest(range(7)) AS place FROM settlement_records WHERE tp_mov = '04')
    WHERE @text(12 + 38 * place, 11) IS NOT NULL
),
summary_records AS (
    SELECT *,
        @code(1, 11) AS employer, @code(12, 13) AS tax_id, @code(25, 6) AS period, @code(31, 6) AS folio,
        @rate(37, 10) AS update_rate, @rate(47, 10) AS surcharge_rate, @money(57, 9) AS fixed_fee,
        @money(66, 9) AS excess_fee, @money(75, 9) AS cash_benefit, @money(84, 9) AS retiree_medical,
        @money(93, 9) AS work_risk, @money(102, 9) AS disability, @money(111, 9) AS nursery,
        @money(120, 11) AS branch_subtotal, @money(131, 9) AS branch_update, @money(140, 9) AS branch_surcharges,
        @money(149, 9) AS retirement, @money(158, 9) AS old_age, @money(167, 11) AS pension_subtotal,
        @money(178, 9) AS pension_update, @money(187, 9) AS pension_surcharges, @money(196, 11) AS voluntary,
        @money(207, 9) AS housing, @money(216, 9) AS housing_with_loan, @money(225, 9) AS loan_repayment,
        @money(234, 9) AS housing_update, @money(243, 9) AS housing_surcharges, @money(252, 9) AS complementary
    FROM settlement_records WHERE tp_mov = '05'
),
validation_records AS (
    SELECT *,
        @code(1, 11) AS employer, @code(12, 13) AS tax_id, @code(25, 6) AS period, @code(31, 6) AS folio,
        @rate(37, 10) AS rate_sum, @count(47, 10) AS file_size, @date(57, 8) AS due_date, @count(65, 2) AS disks,
        @code(67, 4) AS software_version, @money(71, 12) AS main_amount, @money(83, 12) AS pension_amount,
        @money(95, 12) AS housing_amount, @money(107, 12) AS loan_amount, @code(119, 19) AS checksum,
        @money(138, 9) AS refund_1, @money(147, 9) AS refund_2, @money(156, 9) AS refund_3,
        @money(165, 9) AS refund_4, @money(174, 9) AS refund_5, @money(183, 9) AS refund_6,
        @money(192, 9) AS refund_7, @money(201, 9) AS refund_8, @money(210, 9) AS refund_9,
        @money(219, 9) AS refund_10, @money(228, 9) AS refund_11, @code(237, 3) AS factor_1,
        @code(240, 3) AS factor_2, @code(243, 3) AS factor_3, @code(246, 3) AS factor_4, @code(249, 3) AS factor_5,
        @code(252, 3) AS factor_6, @code(255, 3) AS factor_7, @code(258, 3) AS factor_8, @code(261, 3) AS factor_9,
        @code(264, 3) AS factor_10, @code(267, 3) AS factor_11, @money(270, 3) AS absence_factor
    FROM settlement_records WHERE tp_mov = '06'
),
payment_records AS (
    SELECT *,
        @code(1, 2) AS service, @code(3, 8) AS branch_office, @code(11, 11) AS employer,
        @code(11, 8) AS employer_key, @code(19, 2) AS modality, @code(21, 1) AS check_digit,
        @code(22, 1) AS info_flag, @code(23, 6) AS folio, @code(29, 6) AS period, @date(35, 8) AS pay_date,
        @date(43, 8) AS pension_value_date, @date(51, 8) AS main_value_date, @money(59, 12) AS main_amount,
        @money(71, 12) AS pension_amount, @money(83, 12) AS housing_amount, @money(95, 12) AS loan_amount
    FROM records WHERE tp_mov IN ('07', '08')
),
total_records AS (
    SELECT *,
        @count(first_block + 0, 10) AS r06_count,
        @money(first_block + 10, 14) AS r06_main, @money(first_block + 24, 14) AS r06_pension,
        @money(first_block + 38, 14) AS r06_housing, @money(first_block + 52, 14) AS r06_loan,
        @count(first_block + 66, 10) AS r07_count,
        @money(first_block + 76, 14) AS r07_main, @money(first_block + 90, 14) AS r07_pension,
        @money(first_block + 104, 14) AS r07_housing, @money(first_block + 118, 14) AS r07_loan,
        @count(first_block + 132, 10) AS r08_count,
        @money(first_block + 142, 14) AS r08_main, @money(first_block + 156, 14) AS r08_pension,
        @money(first_block + 170, 14) AS r08_housing, @money(first_block + 184, 14) AS r08_loan
    FROM (SELECT *, if(tp_mov = '09', 47, 26) AS first_block FROM envelope_records WHERE tp_mov >= '09')
),
record_figures AS (
    SELECT file_name, id,
        fixed_fee + excess_fee + cash_benefit + retiree_medical + work_risk + disability + nursery AS main,
        surcharges AS extra, retirement + old_age_employer + old_age_worker AS pension,
        retirement_surcharges + old_age_surcharges AS pension_extra
    FROM worker_records
    UNION ALL
    SELECT file_name, id, fixed_fee + excess_fee + cash_benefit + retiree_medical + work_risk + disability + nursery,
        branch_update + branch_surcharges, retirement + old_age, pension_update + pension_surcharges
    FROM summary_records
    UNION ALL SELECT file_name, id, main_amount, 0, pension_amount, 0 FROM validation_records
    UNION ALL SELECT file_name, id, main_amount, 0, pension_amount, 0 FROM payment_records
    UNION ALL SELECT file_name, id, r07_main + r08_main, 0, r07_pension + r08_pension, 0 FROM total_records
    UNION ALL SELECT file_name, id, 0, 0, 0, 0 FROM records WHERE tp_mov IN ('00', '01', '02', '04')
),
owing AS (
    SELECT *, if(tp_mov IN ('02', '04'), @text(1, 11), @raw(1, 11)) AS payer,
        coalesce(CASE
            WHEN tp_mov NOT IN ('03', '04') THEN @count(31, 6)
            WHEN regexp_full_match(carried_folio, '[0-9]+') THEN try_cast(carried_folio AS BIGINT) END, 0) AS folio_no
    FROM settlement_records
),
paying AS (
    SELECT *, @text(11, 11) AS payer, coalesce(@count(23, 6), 0) AS folio_no FROM payment_records
),
pays AS (
    SELECT file_name, owing.id, paying.id AS payment_id, pay_date
    FROM owing JOIN paying USING (file_name, bank, group_no, folio_no, payer)
),
loaded_slots AS (
    SELECT * FROM slots JOIN pays USING (file_name, id) WHERE movement_type IS NOT NULL
),
loaded_rows AS (
    SELECT file_name, id, transfer_date, record_type FROM records WHERE tp_mov NOT BETWEEN '02' AND '06'
    UNION ALL
    SELECT file_name, id, transfer_date, record_type FROM records JOIN pays USING (file_name, id) WHERE tp_mov <> '04'
    UNION ALL
    SELECT file_name, id, transfer_date, record_type FROM loaded_slots
),
loaded AS (
    SELECT file_name, transfer_date, record_type, count(*) AS cases,
        sum(COLUMNS(['main', 'extra', 'pension', 'pension_extra']))::DECIMAL(28, 2)
    FROM loaded_rows JOIN record_figures USING (file_name, id)
    GROUP BY file_name, transfer_date, record_type
),
control_readings AS (
    SELECT *,
        nullif(regexp_extract(substring(trim(tipo_registro, ' '), 5, 2), '\d\d'), '') AS record_type,
        try_cast(regexp_extract(replace(casos, ',', ''), '^ *(\d{1,15}) *$', 1) AS BIGINT) AS cases,
        amounts[1] AS main, amounts[2] AS extra, amounts[3] AS pension, amounts[4] AS pension_extra
    FROM (
        SELECT *, [
            try_cast(regexp_extract(replace(field, ',', ''), '^ *(-?\d{1,15}(\.\d\d?)?) *$', 1) AS DECIMAL(18, 2))
            FOR field IN [cuatro_ramos, act_recargos, rcv, act_recargos_rcv]
        ] AS amounts
        FROM control_figures
    )
),
control_entries AS (
    SELECT DISTINCT file_name, record_type, cases, main, extra, pension, pension_extra
    FROM accepted_files JOIN control_readings ON control_file IN ('FECH' || stem || '.TXT', 'FECH' || stem || '.txt')
    WHERE record_type IS NOT NULL
),
unconfirmed_counts AS (
    SELECT * FROM loaded ANTI JOIN control_entries USING (file_name, record_type, cases)
    WHERE record_type NOT IN ('04', '08') AND file_name IN (SELECT file_name FROM control_entries)
),
unconfirmed_amounts AS (
    SELECT * FROM loaded ANTI JOIN control_entries USING (file_name, record_type, main, pension)
    WHERE record_type IN ('09', '10', '11') AND file_name IN (SELECT file_name FROM control_entries)
),
staged_rows AS (
    SELECT staged_file, line_no, parts[1] AS nss, parts[2] AS employer, parts[3] AS movement_type,
        parts[4] AS movement_date, parts[5] AS transfer_date, parts[6] AS bank, parts[7] AS folio,
        parts[8] AS leave_folio, parts[9] AS days, parts[10] AS salary
    FROM (
        SELECT *, [nullif(nullif(part, ''), '""') FOR part IN string_split(line, '|')] AS parts
        FROM staged_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY staged_file)
    )
    WHERE trim(line, ' ') <> '' AND NOT regexp_matches(line, '[\r\n]')
),
standing_workers AS (
    SELECT DISTINCT * FROM worker_history QUALIFY processed_at = max(processed_at) OVER (PARTITION BY file_name)
),
standing_payments AS (
    SELECT DISTINCT * FROM payment_history QUALIFY processed_at = max(processed_at) OVER (PARTITION BY file_name)
),
valid_periods AS (
    SELECT strftime(range, '%Y%m') AS period, range::DATE AS period_start, year(range) * 12 + month(range) AS month_no
    FROM range(TIMESTAMP '1900-01-01', TIMESTAMP '3000-01-01', INTERVAL 1 MONTH)
),
step_outcomes AS (
    SELECT * EXCLUDE (coded),
        if(coded, replace(split_part(split_part(error_text, '[', 2), ']', 1), '''', ''), '0') AS code,
        if(coded, replace(split_part(split_part(error_text, '(', 2), ',', 1), '''', ''), coalesce(error_text, ''))
            AS detail
    FROM (SELECT *, contains(error_text, '[') AND contains(error_text, '(') AS coded FROM step_results)
)
