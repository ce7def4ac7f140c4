SELECT patient_id, drug_id, severity, outcome, total_score, fda_reportable FROM assessed_events
