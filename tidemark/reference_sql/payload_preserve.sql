SELECT seq, record_id, payload_json FROM rec_batch WHERE record_id IS NOT NULL
