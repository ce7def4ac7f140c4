WITH approvals AS (SELECT drug_id, min(approval_year) AS approval_year FROM drugs GROUP BY ALL),
last_deaths AS (
    SELECT patient_id, max(event_day) AS death_day FROM parsed_reports WHERE outcome_term = 'death' GROUP BY ALL
)
SELECT patient_id, drug_id, event_date, outcome, received_at, event_day,
    CASE
        WHEN event_day IS NULL THEN 'NO_DAY'
        WHEN event_day > received_day THEN 'AFTER_RECEIPT'
        WHEN year(event_day) < approval_year THEN 'BEFORE_APPROVAL'
        WHEN event_day > death_day THEN 'AFTER_DEATH'
    END AS problem
FROM parsed_reports
LEFT JOIN approvals USING (drug_id)
LEFT JOIN last_deaths USING (patient_id)
WHERE problem IS NOT NULL
