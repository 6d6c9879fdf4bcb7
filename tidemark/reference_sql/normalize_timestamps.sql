SELECT seq, module, created_time_utc, modified_time_utc FROM rec
