SELECT file_name, record_type, main AS loaded_main, pension AS loaded_pension FROM unconfirmed_amounts
