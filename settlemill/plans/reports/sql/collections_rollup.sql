SELECT (3 - grouping(month) - grouping(bank) - grouping(record_type))::INTEGER AS level, month, bank, record_type,
    count(*) AS payments, count(DISTINCT employer) AS employers,
    coalesce(sum(COLUMNS('.*_amount')), 0)::DECIMAL(28, 2)
FROM (SELECT *, strftime(pay_date, '%Y-%m') AS month FROM standing_payments)
GROUP BY ROLLUP (month, bank, record_type)
