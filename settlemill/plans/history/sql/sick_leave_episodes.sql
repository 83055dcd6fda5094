WITH claims AS (
    SELECT DISTINCT nss, leave_folio, movement_date, days FROM loaded_slots
    WHERE movement_type = '12' AND days >= 1 AND movement_date < DATE '9999-01-01'
),
covered AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY nss ORDER BY day))::INTEGER AS episode
    FROM (SELECT nss, movement_date, movement_date + unnest(range(days))::INTEGER AS day FROM claims)
)
SELECT nss, min(day) AS start_date, max(day) AS end_date, count(DISTINCT day)::INTEGER AS days,
    count(*) FILTER (day = movement_date) AS leaves, count(*) AS claimed_days
FROM covered GROUP BY nss, episode
