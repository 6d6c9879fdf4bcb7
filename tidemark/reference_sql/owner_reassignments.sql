SELECT seq, module, record_id, old_owner_id, new_owner_id, modified_time_utc FROM (
  SELECT seq, module, record_id, owner_id AS new_owner_id, modified_time_utc,
         lag(owner_id) OVER (PARTITION BY module, record_id ORDER BY seq) AS old_owner_id,
         row_number() OVER (PARTITION BY module, record_id ORDER BY seq) AS n
  FROM (SELECT DISTINCT ON (seq) * FROM written_rec ORDER BY seq))
WHERE n > 1 AND old_owner_id IS DISTINCT FROM new_owner_id
