SELECT integers['patient_id'] AS patient_id, integers['drug_id'] AS drug_id, texts['event_date'] AS event_date,
    texts['symptoms'] AS symptoms, texts['severity'] AS severity, texts['outcome'] AS outcome,
    texts['reported_by'] AS reported_by
FROM typed_uploads
WHERE folder = 'adverse_events'
