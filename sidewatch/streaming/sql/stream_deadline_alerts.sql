SELECT patient_id, drug_id, drug_name, event_date, outcome, total_score, reporting_deadline, received_at,
    CAST(deadline_day - received_day AS INT) AS days_left,
    CASE WHEN days_left IS NULL THEN 'UNKNOWN' WHEN days_left < 0 THEN 'OVERDUE' ELSE 'URGENT' END AS urgency
FROM assessed_events
WHERE fda_reportable AND (days_left IS NULL OR days_left <= 3)
