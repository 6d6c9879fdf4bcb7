SELECT run_id, module, batch_mark AS mark, lines FROM run_facts WHERE complete AND module IN ('Contacts', 'Deals')
