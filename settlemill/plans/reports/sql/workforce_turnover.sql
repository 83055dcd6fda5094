WITH staff AS (
    SELECT DISTINCT nss, employer, period, month_no
    FROM (
        SELECT nss, employer, period FROM standing_workers
        UNION ALL
        SELECT nss, employer, period FROM worker_records SEMI JOIN pays USING (file_name, id)
    ) JOIN valid_periods USING (period)
    WHERE nss IS NOT NULL AND employer IS NOT NULL
),
periods AS (
    SELECT employer, period, count(*) AS workers,
        lag(period) OVER (PARTITION BY employer ORDER BY period) AS previous_period
    FROM staff GROUP BY employer, period
),
former AS (
    SELECT nss, p.employer, p.period FROM periods p JOIN staff s ON s.employer = p.employer AND s.period = previous_period
),
joined AS (
    SELECT employer, period, count(*) AS joiners, count(*) FILTER (moved) AS movers
    FROM (
        SELECT employer, period, EXISTS (
            SELECT 1 FROM staff o WHERE o.nss = s.nss AND o.employer <> s.employer AND o.month_no = s.month_no - 1
        ) AS moved
        FROM staff s ANTI JOIN former USING (nss, employer, period)
    ) GROUP BY ALL
),
gone AS (
    SELECT employer, period, count(*) AS leavers FROM former ANTI JOIN staff USING (nss, employer, period) GROUP BY ALL
)
SELECT employer, period, workers, previous_period,
    if(previous_period IS NULL, NULL, coalesce(joiners, 0)) AS joiners,
    if(previous_period IS NULL, NULL, coalesce(leavers, 0)) AS leavers,
    if(previous_period IS NULL, NULL, coalesce(movers, 0)) AS from_other_employers
FROM periods LEFT JOIN joined USING (employer, period) LEFT JOIN gone USING (employer, period)
