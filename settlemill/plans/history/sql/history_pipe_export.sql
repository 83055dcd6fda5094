SELECT file_name,
    nullif(trim(COLUMNS('^(employer|period|folio|bank|tax_id|employer_name|street|town|postcode)$'), ' '), ''),
    COLUMNS(['risk_premium', 'worker_count', 'pay_date', 'transfer_date'])::VARCHAR
FROM employer_history
