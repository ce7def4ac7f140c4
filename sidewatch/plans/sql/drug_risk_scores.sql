SELECT * EXCLUDE (change_seq, op, changed_at) FROM scored_drug_records WHERE change_seq IS NULL
