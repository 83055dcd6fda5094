WITH compared (record_type, field, file_name, differs) AS (
    SELECT '01', 'origin_type', file_name, origin_type IS DISTINCT FROM @code(3, 2)
    FROM envelope_records WHERE tp_mov = '01'
    UNION ALL SELECT '02', 'delegation', file_name, delegation IS DISTINCT FROM @code(242, 2) FROM employer_records
    UNION ALL SELECT '03', 'share_old_age', file_name, share_old_age <> 0 FROM worker_records
    UNION ALL SELECT '05', 'work_risk', file_name, work_risk <> @money(93, 3) FROM summary_records
    UNION ALL SELECT '05', 'diag_3', file_name, diag_3 IS DISTINCT FROM @code(346, 2) FROM summary_records
    UNION ALL SELECT '06', 'result', file_name, result IS DISTINCT FROM @code(338, 3) FROM validation_records
    UNION ALL SELECT '06', 'refund_10', file_name, refund_10 <> @money(228, 9) FROM validation_records
    UNION ALL SELECT '07', 'employer', file_name, employer IS DISTINCT FROM @code(1, 11) FROM payment_records
    UNION ALL SELECT '07', 'pension_amount', file_name, pension_amount <> @money(83, 12) FROM payment_records
    UNION ALL SELECT '07', 'housing_amount', file_name, housing_amount <> @money(71, 12) FROM payment_records
)
SELECT record_type, field, count(file_name) AS records, count(*) FILTER (differs) AS differing,
    count(DISTINCT file_name) FILTER (differs) AS files
FROM (
    VALUES ('01', 'origin_type'), ('02', 'delegation'), ('03', 'share_old_age'), ('05', 'work_risk'), ('05', 'diag_3'),
        ('06', 'result'), ('06', 'refund_10'), ('07', 'employer'), ('07', 'pension_amount'), ('07', 'housing_amount')
) readings (record_type, field)
LEFT JOIN compared USING (record_type, field)
GROUP BY record_type, field
