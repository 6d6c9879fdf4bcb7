SELECT seq, run_id, page_no, pos, payload FROM usr_batch
