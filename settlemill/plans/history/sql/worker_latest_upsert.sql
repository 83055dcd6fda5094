WITH candidates AS (
    SELECT nss, employer, period, transfer_date, salary, 'history' AS source FROM worker_history
    UNION ALL
    SELECT nss, employer, period, transfer_date, salary, 'feed' FROM worker_records SEMI JOIN pays USING (file_name, id)
),
winners AS (
    SELECT * FROM candidates JOIN valid_periods USING (period)
    WHERE nss IS NOT NULL AND employer IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nss, employer ORDER BY period DESC, transfer_date DESC, source, salary DESC NULLS LAST
    ) = 1
)
SELECT nss, employer, period, transfer_date, salary, source
FROM winners w
WHERE NOT EXISTS (
    SELECT 1 FROM loaded_slots s
    WHERE s.nss = w.nss AND s.employer = w.employer AND movement_type = '02'
        AND movement_date >= w.period_start AND movement_date <> DATE '9999-12-31'
)
