SELECT CAST(modified_time_utc AS DATE) AS day_utc, module, owner_id, count(*) AS changes,
       count(DISTINCT record_id) AS distinct_keys
FROM rec_batch WHERE record_id IS NOT NULL AND modified_time_utc IS NOT NULL
GROUP BY ALL
