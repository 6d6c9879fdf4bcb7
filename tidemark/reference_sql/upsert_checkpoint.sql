SELECT run_id, lower(module) AS entity_name, mark_before AS previous_mark, batch_mark,
       mark_after AS saved_mark, mark_after IS DISTINCT FROM mark_before AS changed
FROM run_facts WHERE written AND module IN ('Contacts', 'Deals')
