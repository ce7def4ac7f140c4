SELECT has_diabetes, has_hypertension, has_kidney_disease,
    if(has_diabetes, 1, 0) + if(has_hypertension, 1, 0) + if(has_kidney_disease, 1, 0) AS comorbidity_count,
    count(DISTINCT patient_id) AS patient_count,
    count(*) AS event_count,
    count(*) FILTER (died) AS deaths,
    count(*) FILTER (high_risk) AS high_risk_events,
    count(*) FILTER (fda_reportable) AS fda_reportable_count,
    avg(total_score) AS avg_total_score
FROM assessed_events
GROUP BY ALL
ORDER BY avg_total_score DESC
