SELECT DISTINCT * EXCLUDE (transfer_date, day_seq, file_name, processed_at) FROM payment_history
