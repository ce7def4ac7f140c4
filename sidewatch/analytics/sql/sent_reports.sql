-- Each submission with its seven fields as one value, and its UTC day.
SELECT to_json((patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by)) AS fields,
    submitted_at, CAST(make_timestamp(epoch_us(submitted_at)) AS DATE) AS sent_day
FROM submissions
