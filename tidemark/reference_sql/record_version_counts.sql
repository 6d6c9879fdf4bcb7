SELECT module, record_id, count(*) AS lines, count(DISTINCT run_id) AS runs,
       count(DISTINCT modified_time_utc) + max(CASE WHEN modified_time_utc IS NULL THEN 1 ELSE 0 END) AS versions,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM rec WHERE record_id IS NOT NULL GROUP BY module, record_id
