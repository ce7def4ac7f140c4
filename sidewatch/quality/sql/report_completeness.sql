WITH facts AS (
    SELECT reporter, CAST(date_trunc('quarter', received_day) AS DATE) AS quarter_start,
        patient_id IN (SELECT patient_id FROM patients WHERE age IS NOT NULL AND upper(left(gender, 1)) IN ('F', 'M'))
            AS with_patient,
        drug_id IN (SELECT drug_id FROM drugs) AS with_drug,
        event_day IS NOT NULL AS with_event_day,
        len(terms) > 0 AS with_symptoms,
        severity_term IN ('mild', 'moderate', 'severe', 'life-threatening') AS with_severity,
        outcome_term IN (SELECT term FROM clinical_weights WHERE kind = 'outcome') AS with_outcome
    FROM parsed_reports
)
SELECT reporter, quarter_start, count(*) AS report_count,
    avg(if(COLUMNS('^with_.*'), 1, 0)) AS '\0',
    avg(if(with_patient AND with_drug AND with_event_day AND with_symptoms AND with_severity AND with_outcome, 1, 0))
        AS complete
FROM facts
GROUP BY reporter, quarter_start
