WITH texts AS (
    SELECT staged_file, line_no, nullif(trim(nss, ' '), '') AS nss, nullif(trim(employer, ' '), '') AS employer,
        nullif(trim(days, ' '), '') AS days_text, nullif(trim(salary, ' '), '') AS salary_text,
        regexp_full_match(days_text, '[+-]?\d{1,9}') AS days_ok,
        regexp_full_match(salary_text, '[+-]?\d{1,15}(\.\d{1,15})?([eE][+-]?\d\d?)?') AS salary_ok
    FROM staged_rows
)
SELECT staged_file, line_no, nss, employer,
    if(days_ok, try_cast(days_text AS INTEGER), NULL) AS days,
    if(salary_ok, try_cast(salary_text AS DOUBLE), NULL) AS salary,
    days_ok IS FALSE OR salary_ok IS FALSE AS cast_failed
FROM texts
