SELECT seq, module, run_id,
       CASE WHEN NOT is_object THEN 'bad_json' WHEN record_id IS NULL THEN 'no_key' ELSE 'too_long' END AS reason,
       payload
FROM rec_batch
WHERE NOT is_object OR record_id IS NULL
   OR length(record_id) + length(regexp_replace(record_id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100
   OR length(owner_id) + length(regexp_replace(owner_id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100
   OR length(owner_name) + length(regexp_replace(owner_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
