SELECT run_id, module, complete, last_page, kept_records, reason FROM verdicts
