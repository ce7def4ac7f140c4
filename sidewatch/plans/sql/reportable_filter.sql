SELECT patient_id, drug_id, drug_name, event_date, symptoms, severity, outcome, total_score, risk_tier,
    reporting_deadline, age, gender, black_box_warning, reported_by
FROM assessed_events
WHERE fda_reportable
