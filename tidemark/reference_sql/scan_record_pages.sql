SELECT seq, module, run_id, page_no, pos, payload FROM rec_batch
