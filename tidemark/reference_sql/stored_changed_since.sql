SELECT * FROM stored_records WHERE modified_time_utc >= TIMESTAMP '2024-02-20 00:00:00'
