SELECT j.job_id,
       m.module AS failed_module,
       f.run_id AS failed_run_id,
       CASE WHEN f.run_id IS NULL THEN NULL WHEN f.complete THEN 'constraint' ELSE f.reason END AS reason,
       coalesce((SELECT list(m2.module ORDER BY m2.rank) FROM (VALUES ('Contacts', 1), ('Deals', 2), ('users', 3)) m2(module, rank)
                  WHERE m2.rank > m.rank), []::VARCHAR[]) AS skipped,
       (SELECT count(*) FROM crm_runs r WHERE r.job_id = j.job_id
          AND CASE r.module WHEN 'Contacts' THEN 1 WHEN 'Deals' THEN 2 ELSE 3 END > m.rank) AS landed_skipped
FROM (SELECT DISTINCT job_id FROM crm_runs) j
JOIN (VALUES ('Contacts', 1), ('Deals', 2), ('users', 3)) m(module, rank)
  ON m.rank = (SELECT min(m3.rank) FROM (VALUES ('Contacts', 1), ('Deals', 2), ('users', 3)) m3(module, rank)
               WHERE NOT EXISTS (SELECT 1 FROM run_facts w WHERE w.job_id = j.job_id AND w.module = m3.module AND w.written))
LEFT JOIN run_facts f ON f.job_id = j.job_id AND f.module = m.module
