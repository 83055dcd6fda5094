WITH monthly AS (
    SELECT nss, employer, period, max(days) AS days, max(salary) AS salary,
        month_no - row_number() OVER (PARTITION BY nss, employer ORDER BY month_no) AS spell
    FROM worker_history JOIN valid_periods USING (period)
    WHERE nss IS NOT NULL AND employer IS NOT NULL
    GROUP BY nss, employer, period, month_no
)
SELECT nss, employer, min(period) AS first_period, max(period) AS last_period, count(*)::INTEGER AS months,
    coalesce(sum(days), 0)::BIGINT AS days,
    first(salary ORDER BY period) AS first_salary, last(salary ORDER BY period) AS last_salary
FROM monthly GROUP BY nss, employer, spell
