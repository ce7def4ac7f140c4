WITH parts AS (
    SELECT risk_tier, symptom_score, outcome_score,
        coalesce(patient_risk_score, 0) AS patient_score, coalesce(drug_risk_score, 0) AS drug_score
    FROM assessed_events
)
SELECT risk_tier,
    CASE greatest(symptom_score, outcome_score, patient_score, drug_score)
        WHEN 0 THEN 'none'
        WHEN symptom_score THEN 'symptom'
        WHEN outcome_score THEN 'outcome'
        WHEN patient_score THEN 'patient'
        ELSE 'drug'
    END AS main_driver,
    count(*) AS event_count,
    count(*) / sum(count(*)) OVER (PARTITION BY risk_tier) AS tier_share,
    avg(symptom_score) AS avg_symptom_score, avg(outcome_score) AS avg_outcome_score,
    avg(patient_score) AS avg_patient_score, avg(drug_score) AS avg_drug_score
FROM parts
GROUP BY 1, 2
