WITH candidates AS (
    SELECT *, false AS from_feed FROM employer_history
    UNION ALL BY NAME
    SELECT *, true AS from_feed FROM employer_records SEMI JOIN pays USING (file_name, id)
)
SELECT employer, period, transfer_date, tax_id, employer_name, postcode, risk_premium,
    CASE
        WHEN bool_and(from_feed) OVER (PARTITION BY employer) THEN 'inserted'
        WHEN from_feed THEN 'updated'
        ELSE 'kept' END AS action
FROM candidates JOIN valid_periods USING (period)
WHERE employer IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employer
    ORDER BY period DESC, transfer_date DESC, from_feed DESC, tax_id DESC NULLS LAST, employer_name DESC NULLS LAST,
        postcode DESC NULLS LAST, risk_premium DESC NULLS LAST
) = 1
