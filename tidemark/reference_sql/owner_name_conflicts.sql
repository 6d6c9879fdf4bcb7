SELECT o.owner_id, count(*) AS names,
       coalesce(list(o.owner_name ORDER BY o.owner_name) FILTER (WHERE o.owner_name IS NOT NULL), []::VARCHAR[]) AS name_list,
       any_value(u.full_name) AS directory_name
FROM (SELECT DISTINCT owner_id, owner_name FROM stored_records WHERE owner_id IS NOT NULL) o
LEFT JOIN users u ON u.record_id = o.owner_id
GROUP BY o.owner_id HAVING count(*) >= 2
