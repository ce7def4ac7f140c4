SELECT drug_id, drug_name, drug_class,
    count(*) AS total_events,
    count(*) FILTER (died) AS deaths,
    count(*) FILTER (high_risk) AS high_risk_events,
    count(*) FILTER (fda_reportable) AS fda_reportable_count,
    avg(total_score) AS avg_severity_score,
    max(total_score) AS max_severity_score,
    count(DISTINCT patient_id) AS unique_patients_affected
FROM assessed_events
GROUP BY ALL
