SELECT patient_id, drug_id, outcome, outcome_score FROM scored_reports
