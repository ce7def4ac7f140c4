-- Each row of a report, with its seven fields as one value.
SELECT to_json((patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by)) AS fields, received_day AS copy_day
FROM parsed_reports
