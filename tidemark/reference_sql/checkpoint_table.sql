SELECT lower(module) AS entity_name, batch_mark AS last_modified_time_utc, started_at AS updated_at_utc
FROM run_facts
WHERE written AND module IN ('Contacts', 'Deals') AND batch_mark IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY module ORDER BY run_id DESC) = 1
