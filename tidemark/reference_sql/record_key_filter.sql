SELECT seq, module, record_id FROM rec WHERE record_id IS NOT NULL
