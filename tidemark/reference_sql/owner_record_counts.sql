SELECT s.owner_id,
       count(*) FILTER (WHERE module = 'Contacts') AS contacts,
       count(*) FILTER (WHERE module = 'Deals') AS deals,
       count(*) AS total,
       coalesce(any_value(u.full_name), max(s.owner_name)) AS display_name,
       any_value(u.email) AS email
FROM stored_records s LEFT JOIN users u ON u.record_id = s.owner_id
GROUP BY s.owner_id
