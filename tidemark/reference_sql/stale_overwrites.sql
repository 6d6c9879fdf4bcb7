SELECT s.module, s.record_id, s.modified_time_utc AS stored_modified, n.newest_seen,
       (SELECT min(w.seq) FROM written_rec w WHERE w.module = s.module AND w.record_id = s.record_id
          AND w.modified_time_utc = n.newest_seen) AS newest_seq
FROM stored_records s
JOIN (SELECT module, record_id, max(modified_time_utc) AS newest_seen FROM written_rec GROUP BY module, record_id) n
  USING (module, record_id)
WHERE n.newest_seen IS NOT NULL AND (s.modified_time_utc IS NULL OR s.modified_time_utc < n.newest_seen)
