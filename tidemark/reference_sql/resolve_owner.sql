SELECT seq, module, owner_id, owner_name FROM rec
