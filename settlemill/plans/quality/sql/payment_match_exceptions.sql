WITH links AS (
    SELECT file_name, payment_id, tp_mov, count(*) OVER (PARTITION BY file_name, id) AS payers
    FROM pays JOIN records USING (file_name, id)
),
per_payment AS (
    SELECT file_name, payment_id AS id, max(payers) FILTER (tp_mov = '02') AS sharing,
        count(*) FILTER (tp_mov = '03') AS workers
    FROM links GROUP BY file_name, payment_id
)
SELECT file_name, id, record_type, bank, group_no, employer, folio, main_amount,
    if(sharing IS NULL, 'orphan', 'shared') AS issue, coalesce(sharing, 0) AS payments,
    coalesce(workers, 0) AS worker_records
FROM payment_records LEFT JOIN per_payment USING (file_name, id)
WHERE sharing IS DISTINCT FROM 1
