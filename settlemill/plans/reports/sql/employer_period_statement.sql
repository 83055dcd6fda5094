WITH entries AS (
    SELECT employer, period, nss,
        list_sum([fixed_fee, excess_fee, cash_benefit, retiree_medical, work_risk, disability, nursery, surcharges])
            AS due
    FROM standing_workers
    UNION ALL BY NAME
    SELECT employer, period, main_amount, true AS is_payment FROM standing_payments
),
statements AS (
    SELECT employer, period, count(DISTINCT nss) AS workers, coalesce(sum(due), 0)::DECIMAL(28, 2) AS owed,
        count(is_payment) AS payments, coalesce(sum(main_amount), 0)::DECIMAL(28, 2) AS paid
    FROM entries JOIN valid_periods USING (period)
    WHERE employer IS NOT NULL
    GROUP BY employer, period
)
SELECT *, (sum(paid - owed) OVER (PARTITION BY employer ORDER BY period))::DECIMAL(28, 2) AS balance FROM statements
