SELECT run_id, job_id, module AS module_api_name, lines AS rows_upserted,
       since_utc AS incremental_from_utc, batch_mark AS last_modified_written_utc
FROM run_facts WHERE written
