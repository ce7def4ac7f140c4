SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by,
    symptom_score, outcome_score, severity_score
FROM scored_reports
