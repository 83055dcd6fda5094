SELECT staged_file, count(*) AS staged_rows,
    count(*) FILTER (NOT (no_nss OR no_employer OR no_type)) AS history_rows,
    count(*) FILTER (no_nss OR no_employer OR no_type) AS quarantined_rows,
    count(*) FILTER (no_nss) AS null_nss, count(*) FILTER (no_employer) AS null_employer,
    count(*) FILTER (no_type) AS null_type
FROM (
    SELECT staged_file, coalesce(trim(nss, ' '), '') = '' AS no_nss,
        coalesce(trim(employer, ' '), '') = '' AS no_employer, coalesce(trim(movement_type, ' '), '') = '' AS no_type
    FROM staged_rows
)
GROUP BY staged_file
