WITH sums AS (
    SELECT employer,
        coalesce(sum(list_sum([main_amount, pension_amount, housing_amount, loan_amount])), 0)::DECIMAL(28, 2) AS paid
    FROM standing_payments WHERE employer IS NOT NULL GROUP BY employer
),
offices AS (
    SELECT employer, last(delegation ORDER BY processed_at, delegation) AS office
    FROM employer_history WHERE delegation IS NOT NULL GROUP BY employer
)
SELECT delegation, (row_number() OVER (PARTITION BY delegation ORDER BY paid DESC, employer))::INTEGER AS position,
    employer, paid, paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY delegation), 0)::DOUBLE AS share
FROM (SELECT *, coalesce(office, '99') AS delegation FROM sums LEFT JOIN offices USING (employer))
QUALIFY position <= 10
