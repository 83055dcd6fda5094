SELECT file_name, id, tp_mov, resto, row_number() OVER (PARTITION BY file_name ORDER BY id) AS row_no,
    carried_folio AS folio, bank, transfer_date, day_seq, group_no
FROM carried_lines
