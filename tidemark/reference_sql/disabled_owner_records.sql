SELECT s.module, s.record_id, s.owner_id, u.status
FROM stored_records s JOIN users u ON u.record_id = s.owner_id
WHERE u.status IS NULL OR lower(trim(u.status, (SELECT chars FROM ws))) <> 'active'
