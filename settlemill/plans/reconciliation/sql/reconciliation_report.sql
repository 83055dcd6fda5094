SELECT file_name, record_type, l.cases AS loaded_cases, c.cases AS control_cases,
    l.main AS loaded_main, c.main AS control_main, l.extra AS loaded_extra, c.extra AS control_extra,
    l.pension AS loaded_pension, c.pension AS control_pension,
    l.pension_extra AS loaded_pension_extra, c.pension_extra AS control_pension_extra
FROM loaded l JOIN control_entries c USING (file_name, record_type)
