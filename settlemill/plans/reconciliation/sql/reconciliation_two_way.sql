WITH stated AS (
    SELECT file_name, record_type, count(*) AS entries, if(count(*) = 1, first(control_entries), NULL) AS sole
    FROM control_entries GROUP BY file_name, record_type
),
sides AS (
    SELECT file_name, record_type, coalesce(entries, 0) AS entries,
        coalesce(cases, 0) AS loaded_cases, sole.cases AS control_cases,
        coalesce(main, 0) AS loaded_main, sole.main AS control_main,
        coalesce(extra, 0) AS loaded_extra, sole.extra AS control_extra,
        coalesce(pension, 0) AS loaded_pension, sole.pension AS control_pension,
        coalesce(pension_extra, 0) AS loaded_pension_extra, sole.pension_extra AS control_pension_extra
    FROM loaded FULL JOIN stated USING (file_name, record_type)
)
SELECT *,
    CASE
        WHEN entries = 0 THEN 'no_control'
        WHEN entries > 1 THEN 'conflict'
        WHEN control_cases + control_main + control_extra + control_pension + control_pension_extra IS NULL
            THEN 'unreadable'
        WHEN loaded_cases = control_cases AND loaded_main = control_main AND loaded_extra = control_extra
            AND loaded_pension = control_pension AND loaded_pension_extra = control_pension_extra THEN 'match'
        WHEN loaded_cases = 0 THEN 'not_loaded'
        WHEN loaded_cases <> control_cases THEN 'count_differs'
        ELSE 'amount_differs' END AS status
FROM sides WHERE record_type <> '04'
