SELECT
    row_number() OVER (
        ORDER BY transfer_date, file_name, processed_at,
            employer NULLS FIRST, nss NULLS FIRST, period NULLS FIRST, folio NULLS FIRST
    ) AS row_no,
    transfer_date, file_name, processed_at, employer, nss, period, folio
FROM worker_history
