SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by, first_received_at, total_score,
    CAST(deadline_day AS VARCHAR) AS reporting_deadline, greatest(deadline_day, received_day) AS due_day
FROM distinct_reports
WHERE deadline_day IS NOT NULL AND due_day < DATE '2024-12-31' AND coalesce(first_sent_day > due_day, true)
