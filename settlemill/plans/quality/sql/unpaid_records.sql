SELECT file_name, id, record_type, bank, group_no, if(tp_mov IN ('02', '04'), payer, @code(1, 11)) AS employer,
    CASE
        WHEN bank IS NULL THEN 'no_bank'
        WHEN payers IS NULL THEN 'no_payment'
        WHEN payer IS NULL OR NOT list_contains(payers, payer) THEN 'employer'
        ELSE 'folio' END AS reason,
    main::DECIMAL(18, 2) AS main, pension::DECIMAL(18, 2) AS pension
FROM owing
ANTI JOIN pays USING (file_name, id)
JOIN record_figures USING (file_name, id)
LEFT JOIN (SELECT file_name, bank, group_no, list(payer) AS payers FROM paying GROUP BY ALL)
    USING (file_name, bank, group_no)
