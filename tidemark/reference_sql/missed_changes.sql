SELECT v.module, v.record_id, v.modified_time_utc, v.found_run_id,
       (SELECT min(i.run_id) FROM run_facts i
         WHERE i.written AND i.module = v.module AND i.since_header IS NOT NULL
           AND i.run_id < v.found_run_id AND i.started_at > v.modified_time_utc) AS passed_run_id
FROM (SELECT module, record_id, modified_time_utc, arg_min(run_id, seq) AS found_run_id
      FROM written_rec WHERE modified_time_utc IS NOT NULL GROUP BY module, record_id, modified_time_utc) v
JOIN run_facts fr ON fr.run_id = v.found_run_id
WHERE fr.since_header IS NULL AND passed_run_id IS NOT NULL
