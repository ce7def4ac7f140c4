-- The silver rows together with every intermediate value.
SELECT report.*,
    age, gender, has_diabetes, has_hypertension, has_kidney_disease, patient_risk_score,
    drug_name, drug_class, manufacturer, black_box_warning, drug_risk_score,
    severity_score + coalesce(patient_risk_score, 0) + coalesce(drug_risk_score, 0) AS total_score,
    CASE
        WHEN total_score >= 30 THEN 'CRITICAL'
        WHEN total_score >= 20 THEN 'HIGH'
        WHEN total_score >= 10 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS risk_tier,
    coalesce(lower(severity) IN ('life-threatening', 'severe'), false) AS by_severity,
    coalesce(lower(outcome) IN ('death', 'hospitalized'), false) AS by_outcome,
    total_score >= 20 AS high_risk,
    by_severity OR by_outcome OR high_risk AS fda_reportable,
    CASE WHEN fda_reportable THEN event_day + 15 END AS deadline_day,
    CAST(deadline_day AS VARCHAR) AS reporting_deadline,
    outcome IS NOT DISTINCT FROM 'death' AS died,
    CASE WHEN age >= 65 THEN '65_plus' WHEN age >= 50 THEN '50_to_64' WHEN age < 50 THEN 'under_50' ELSE 'unknown' END
        AS age_band,
    if(upper(left(gender, 1)) IN ('F', 'M'), upper(left(gender, 1)), 'unknown') AS gender_group
FROM scored_reports AS report
LEFT JOIN patient_risk_scores AS patient ON patient.patient_id = report.patient_id
LEFT JOIN drug_risk_scores AS drug ON drug.drug_id = report.drug_id
