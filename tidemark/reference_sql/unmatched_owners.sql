SELECT owner_id, count(*) FILTER (WHERE module = 'Contacts') AS contacts,
       count(*) FILTER (WHERE module = 'Deals') AS deals, max(owner_name) AS any_name
FROM stored_records s
WHERE owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.record_id = s.owner_id)
GROUP BY owner_id
