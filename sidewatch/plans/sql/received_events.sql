-- The silver rows, each with the time at which its report arrived.
SELECT drug_id, patient_id, event_date, outcome, reported_by, severity, symptoms, severity_score,
    age, gender, has_diabetes, has_hypertension, has_kidney_disease, patient_risk_score,
    drug_name, drug_class, manufacturer, black_box_warning, drug_risk_score,
    total_score, risk_tier, fda_reportable, reporting_deadline, received_at
FROM assessed_events
