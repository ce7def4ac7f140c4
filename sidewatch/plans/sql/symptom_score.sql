SELECT patient_id, drug_id, symptoms, symptom_score FROM scored_reports
