SELECT r.run_id, r.module, r.trigger_type, r.started_at,
       (SELECT count(*) FROM crm_pages p WHERE p.run_id = r.run_id) AS pages,
       (SELECT count(*) FROM crm_pages p WHERE p.run_id = r.run_id
          AND (p.http_status NOT IN (200, 204, 304) OR p.error_text IS NOT NULL)) AS error_pages,
       CASE WHEN r.module = 'users' THEN (SELECT count(DISTINCT seq) FROM user_records u WHERE u.run_id = r.run_id)
            ELSE (SELECT count(DISTINCT seq) FROM crm_records c WHERE c.run_id = r.run_id) END AS lines,
       (SELECT min(fetched_at) FROM crm_pages p WHERE p.run_id = r.run_id) AS first_fetch,
       (SELECT max(fetched_at) FROM crm_pages p WHERE p.run_id = r.run_id) AS last_fetch,
       (epoch_us((SELECT max(fetched_at) FROM crm_pages p WHERE p.run_id = r.run_id)) - epoch_us(r.started_at)) / 1e6
         AS duration_seconds
FROM crm_runs r
