WITH stated AS (
    SELECT * FROM employer_history JOIN valid_periods USING (period)
    WHERE employer IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employer, period ORDER BY processed_at DESC, risk_premium DESC NULLS LAST, postcode DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *,
        row_number() OVER by_period = 1 OR risk_premium IS DISTINCT FROM lag(risk_premium) OVER by_period
            OR postcode IS DISTINCT FROM lag(postcode) OVER by_period AS starts
    FROM stated
    WINDOW by_period AS (PARTITION BY employer ORDER BY period)
)
SELECT employer, version_no, risk_premium, postcode, min(period) AS valid_from,
    lead(min(period)) OVER (PARTITION BY employer ORDER BY version_no) AS valid_to, count(*) AS periods
FROM (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY employer ORDER BY period))::INTEGER AS version_no
    FROM changes
)
GROUP BY employer, version_no, risk_premium, postcode
