SELECT file_name, record_type, cases AS loaded_cases FROM unconfirmed_counts
