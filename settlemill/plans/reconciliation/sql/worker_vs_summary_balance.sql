WITH figured AS (SELECT * FROM records JOIN record_figures USING (file_name, id))
SELECT s.file_name, s.id, employer, period, count(w.id) AS workers,
    (any_value(s.main) - coalesce(sum(w.main), 0))::DECIMAL(28, 2) AS main_diff,
    (any_value(s.extra) - coalesce(sum(w.extra), 0))::DECIMAL(28, 2) AS extra_diff,
    (any_value(s.pension) - coalesce(sum(w.pension), 0))::DECIMAL(28, 2) AS pension_diff,
    (any_value(s.pension_extra) - coalesce(sum(w.pension_extra), 0))::DECIMAL(28, 2) AS pension_extra_diff,
    main_diff = 0 AND extra_diff = 0 AND pension_diff = 0 AND pension_extra_diff = 0 AS balanced
FROM (SELECT * FROM summary_records JOIN record_figures USING (file_name, id)) s
LEFT JOIN (SELECT * FROM figured WHERE tp_mov = '03') w USING (file_name, lot_no, group_no)
GROUP BY s.file_name, s.id, employer, period
