SELECT w.module, CAST(f.started_at AS DATE) AS day_utc,
       count(*) FILTER (WHERE w.run_id = (SELECT min(x.run_id) FROM written_rec x
                                           WHERE x.module = w.module AND x.record_id = w.record_id)) AS inserted_keys,
       count(*) FILTER (WHERE w.run_id <> (SELECT min(x.run_id) FROM written_rec x
                                            WHERE x.module = w.module AND x.record_id = w.record_id)) AS rewritten_keys
FROM (SELECT DISTINCT module, record_id, run_id FROM written_rec) w JOIN run_facts f USING (run_id)
GROUP BY ALL
