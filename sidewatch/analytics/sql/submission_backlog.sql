SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by, first_received_at, report_count, total_score,
    CAST(deadline_day AS VARCHAR) AS reporting_deadline,
    CAST(deadline_day - DATE '2024-12-31' AS INT) AS days_until_deadline,
    CASE
        WHEN days_until_deadline IS NULL THEN 'UNKNOWN'
        WHEN days_until_deadline < 0 THEN 'OVERDUE'
        WHEN days_until_deadline <= 3 THEN 'URGENT'
        WHEN days_until_deadline <= 7 THEN 'DUE_SOON'
        ELSE 'ON_TRACK'
    END AS urgency
FROM distinct_reports
JOIN (SELECT fields, count(*) AS report_count FROM report_copies WHERE copy_day <= DATE '2024-12-31' GROUP BY fields)
    USING (fields)
WHERE fda_reportable AND coalesce(first_sent_day > DATE '2024-12-31', true)
ORDER BY reporting_deadline NULLS FIRST
