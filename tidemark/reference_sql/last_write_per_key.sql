SELECT run_id, record_id, any_value(module) AS module, max(seq) AS seq,
       arg_max(modified_time_utc, seq) AS modified_time_utc, count(*) AS versions
FROM rec_batch WHERE record_id IS NOT NULL GROUP BY run_id, record_id
