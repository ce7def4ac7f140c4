SELECT patient_id, drug_id, total_score, risk_tier FROM assessed_events
