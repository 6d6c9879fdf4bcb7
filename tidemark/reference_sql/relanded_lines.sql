SELECT 'crm_records' AS source, seq, any_value(run_id) AS run_id, count(*) AS copies
FROM crm_records GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'user_records', seq, any_value(run_id), count(*) FROM user_records GROUP BY seq HAVING count(*) > 1
