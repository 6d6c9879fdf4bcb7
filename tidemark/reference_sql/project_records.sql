SELECT seq, module, record_id, owner_id, owner_name, created_time_utc, modified_time_utc, payload_json FROM rec
