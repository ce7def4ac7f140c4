-- Each distinct report with the gravest of its silver rows, and the day of its first submission.
WITH assessed AS (
    SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by,
        to_json((patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by)) AS fields,
        min(received_at) AS first_received_at, min(received_day) AS received_day, max(total_score) AS total_score,
        bool_or(fda_reportable) AS fda_reportable, max(deadline_day) AS deadline_day, max(month_start) AS month_start
    FROM assessed_events
    GROUP BY ALL
)
SELECT * FROM assessed
LEFT JOIN (SELECT fields, min(sent_day) AS first_sent_day FROM sent_reports GROUP BY fields) USING (fields)
