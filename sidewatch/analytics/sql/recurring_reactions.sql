WITH spans AS (
    SELECT drug_id, symptom, patient_id, max(event_day) - min(event_day) AS span
    FROM (SELECT drug_id, patient_id, event_day, unnest(terms) AS symptom FROM parsed_reports)
    WHERE patient_id IS NOT NULL AND drug_id IS NOT NULL AND event_day IS NOT NULL
    GROUP BY ALL
)
SELECT drug_id, symptom, count(*) AS patient_count, count(*) FILTER (span > 30) AS recurring_patients,
    avg(span) FILTER (span > 30) AS avg_span_days
FROM spans
GROUP BY ALL
HAVING recurring_patients > 0
