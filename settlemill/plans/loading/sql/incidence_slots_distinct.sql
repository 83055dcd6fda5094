SELECT file_name, bank, group_no, carried_folio AS folio, employer, nss, movement_type, movement_date, leave_folio,
    days, salary, result, diag_1, diag_2, diag_3, count(*) AS copies
FROM slots GROUP BY ALL
