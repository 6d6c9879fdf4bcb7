SELECT owner_id, owner_name FROM contacts WHERE owner_id IS NOT NULL
UNION
SELECT owner_id, owner_name FROM deals WHERE owner_id IS NOT NULL
