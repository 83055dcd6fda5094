WITH paid AS (
    SELECT employer, month_no FROM payment_history JOIN valid_periods USING (period) WHERE employer IS NOT NULL
),
expected AS (
    SELECT employer, unnest(generate_series(min(month_no), (SELECT max(month_no) FROM paid))) AS month_no
    FROM paid GROUP BY employer
),
missing AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY employer ORDER BY month_no) AS gap
    FROM expected ANTI JOIN paid USING (employer, month_no) JOIN valid_periods USING (month_no)
)
SELECT employer, min(period) AS first_missing, max(period) AS last_missing, count(*)::INTEGER AS months,
    max(month_no) = (SELECT max(month_no) FROM paid) AS still_open
FROM missing GROUP BY employer, gap
