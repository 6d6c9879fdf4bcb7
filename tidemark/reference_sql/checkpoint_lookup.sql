SELECT job_id, entity_name, saved_mark, saved_mark IS NOT NULL AS has_checkpoint FROM (
  SELECT j.job_id, e.entity_name,
         (SELECT f.batch_mark FROM run_facts f
           WHERE lower(f.module) = e.entity_name AND f.written AND f.batch_mark IS NOT NULL AND f.job_id < j.job_id
           ORDER BY f.run_id DESC LIMIT 1) AS saved_mark
  FROM (SELECT DISTINCT job_id FROM crm_runs) j, (VALUES ('contacts'), ('deals')) e(entity_name))
