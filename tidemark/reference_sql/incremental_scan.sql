SELECT seq, module, run_id, modified_time_utc, payload FROM rec
WHERE modified_time_utc IS NULL OR modified_time_utc >= TIMESTAMP '2024-02-15 00:00:00'
