SELECT w.record_id, w.owner_id, w.owner_name, w.created_time_utc, w.modified_time_utc, w.payload_json,
       w.last_synced_at_utc
FROM written_rec w JOIN crm_runs r USING (run_id)
WHERE w.module = 'Contacts'
  AND (SELECT min(started_at) FROM crm_runs j WHERE j.job_id = r.job_id) < TIMESTAMP '2024-02-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY w.record_id ORDER BY w.seq DESC) = 1
