, snaps AS (
  SELECT run_id, record_id, full_name, email, status FROM written_usr
  QUALIFY row_number() OVER (PARTITION BY run_id, record_id ORDER BY seq DESC) = 1),
chain AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id FROM run_facts WHERE written AND module = 'users')
SELECT * FROM (
  SELECT c.run_id, n.record_id, 'joined' AS change_kind, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
  FROM chain c JOIN snaps n ON n.run_id = c.run_id
  WHERE c.prev_run_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM snaps o WHERE o.run_id = c.prev_run_id AND o.record_id = n.record_id)
  UNION ALL
  SELECT c.run_id, o.record_id, 'left', NULL, NULL
  FROM chain c JOIN snaps o ON o.run_id = c.prev_run_id
  WHERE NOT EXISTS (SELECT 1 FROM snaps n WHERE n.run_id = c.run_id AND n.record_id = o.record_id)
  UNION ALL
  SELECT c.run_id, n.record_id, 'renamed', o.full_name, n.full_name
  FROM chain c JOIN snaps n ON n.run_id = c.run_id JOIN snaps o ON o.run_id = c.prev_run_id AND o.record_id = n.record_id
  WHERE o.full_name IS DISTINCT FROM n.full_name
  UNION ALL
  SELECT c.run_id, n.record_id, 'status', o.status, n.status
  FROM chain c JOIN snaps n ON n.run_id = c.run_id JOIN snaps o ON o.run_id = c.prev_run_id AND o.record_id = n.record_id
  WHERE o.status IS DISTINCT FROM n.status
  UNION ALL
  SELECT c.run_id, n.record_id, 'email', o.email, n.email
  FROM chain c JOIN snaps n ON n.run_id = c.run_id JOIN snaps o ON o.run_id = c.prev_run_id AND o.record_id = n.record_id
  WHERE o.email IS DISTINCT FROM n.email)
