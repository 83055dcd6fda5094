WITH units AS (
    SELECT file_name, id, record_type FROM records WHERE tp_mov <> '04'
    UNION ALL
    SELECT file_name, id, record_type FROM slots WHERE movement_type IS NOT NULL
)
SELECT file_name, record_type, count(*) AS sent,
    count(*) FILTER (record_type BETWEEN '02' AND '06' AND payments IS NULL) AS dropped_unpaid,
    coalesce(sum(payments - 1), 0)::BIGINT AS added_by_payments, coalesce(any_value(cases), 0) AS loaded
FROM units
LEFT JOIN (SELECT file_name, id, count(*) AS payments FROM pays GROUP BY ALL) USING (file_name, id)
LEFT JOIN loaded USING (file_name, record_type)
GROUP BY file_name, record_type
