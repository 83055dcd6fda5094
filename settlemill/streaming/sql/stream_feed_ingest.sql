SELECT file_name, record_type, transfer_date, cases, main, pension FROM loaded SEMI JOIN pending_files USING (file_name)
