SELECT u.record_id, u.full_name, u.status, u.last_synced_at_utc FROM users u
WHERE NOT EXISTS (SELECT 1 FROM written_usr w WHERE w.record_id = u.record_id
                    AND w.run_id = (SELECT max(run_id) FROM run_facts WHERE written AND module = 'users'))
