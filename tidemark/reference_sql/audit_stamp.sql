SELECT c.record_id, c.last_synced_at_utc,
       (SELECT count(DISTINCT w.run_id) FROM written_rec w WHERE w.module = 'Contacts' AND w.record_id = c.record_id)
         AS written_batches
FROM contacts c
