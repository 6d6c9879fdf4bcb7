SELECT email_key, count(DISTINCT record_id) AS users, list(DISTINCT record_id ORDER BY record_id) AS record_ids
FROM (SELECT lower(trim(email, (SELECT chars FROM ws))) AS email_key, record_id FROM users WHERE email IS NOT NULL)
GROUP BY email_key HAVING count(DISTINCT record_id) >= 2
