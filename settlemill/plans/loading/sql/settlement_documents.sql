WITH staff AS (
    SELECT file_name, lot_no, group_no, sum(main) AS main_total,
        list({'id': id, 'nss': nss, 'salary': salary, 'main': main::DECIMAL(18, 2)} ORDER BY id) AS workers
    FROM worker_records JOIN record_figures USING (file_name, id)
    GROUP BY file_name, lot_no, group_no
),
paid AS (
    SELECT pays.file_name, pays.id,
        list({'id': p.id, 'record_type': record_type, 'pay_date': p.pay_date, 'main_amount': main_amount} ORDER BY p.id)
            AS payments
    FROM pays JOIN payment_records p ON p.file_name = pays.file_name AND p.id = payment_id
    GROUP BY pays.file_name, pays.id
)
SELECT file_name, id, employer, period, folio, bank, transfer_date,
    coalesce(main_total, 0)::DECIMAL(28, 2) AS main_total,
    coalesce(workers, []) AS workers, coalesce(payments, []) AS payments
FROM employer_records LEFT JOIN staff USING (file_name, lot_no, group_no) LEFT JOIN paid USING (file_name, id)
