SELECT patient_id, drug_id, severity_score, patient_risk_score, drug_risk_score, total_score FROM assessed_events
