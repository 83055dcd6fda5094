SELECT file_name, lot_no, group_no, nss,
    count(*) FILTER (tp_mov = '03') AS worker_records, count(*) FILTER (tp_mov = '04') AS slots,
    coalesce(sum(sick_days), 0)::BIGINT AS stated_sick,
    coalesce(sum(days) FILTER (movement_type = '12'), 0)::BIGINT AS slot_sick,
    coalesce(sum(absent_days), 0)::BIGINT AS stated_absent,
    coalesce(sum(days) FILTER (movement_type = '11'), 0)::BIGINT AS slot_absent
FROM (SELECT * FROM worker_records UNION ALL BY NAME SELECT * FROM slots)
WHERE nss IS NOT NULL
GROUP BY file_name, lot_no, group_no, nss
HAVING stated_sick <> slot_sick OR stated_absent <> slot_absent OR count(*) FILTER (tp_mov = '03') = 0
