SELECT run_id, module, lines, rereads, CASE WHEN lines > 0 THEN rereads / lines END AS share FROM (
  SELECT f.run_id, f.module, f.lines,
         (SELECT count(*) FROM written_rec w WHERE w.run_id = f.run_id AND w.modified_time_utc IS NOT NULL
            AND EXISTS (SELECT 1 FROM written_rec p WHERE p.run_id = (
                          SELECT max(g.run_id) FROM run_facts g WHERE g.written AND g.module = f.module AND g.run_id < f.run_id)
                        AND p.record_id = w.record_id AND p.modified_time_utc = w.modified_time_utc)) AS rereads
  FROM run_facts f
  WHERE f.written AND f.module IN ('Contacts', 'Deals') AND f.since_header IS NOT NULL)
