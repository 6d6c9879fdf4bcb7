SELECT seq, record_id, full_name, email, status, payload_json FROM usr
