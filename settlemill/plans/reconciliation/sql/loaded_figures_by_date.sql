SELECT transfer_date, record_type, count(DISTINCT file_name) AS files, sum(cases)::BIGINT AS cases,
    sum(COLUMNS(['main', 'extra', 'pension', 'pension_extra']))::DECIMAL(28, 2),
    (
        SELECT sum(same_day.cases)::BIGINT FROM loaded same_day
        WHERE same_day.transfer_date = l.transfer_date AND same_day.record_type NOT IN ('04', '08')
    ) AS date_total
FROM loaded l GROUP BY transfer_date, record_type
