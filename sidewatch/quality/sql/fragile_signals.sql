WITH per_patient AS (
    SELECT row(drug_id, drug_name, drug_class) AS drug, patient_id,
        count(*) FILTER (died) AS own_deaths, count(*) FILTER (high_risk) AS own_high_risk
    FROM assessed_events
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT drug_id, drug_name, drug_class, deaths, high_risk_events, min(patient_id) AS deciding_patient_id
FROM investigation_list
JOIN per_patient ON drug IS NOT DISTINCT FROM row(drug_id, drug_name, drug_class)
WHERE own_deaths = deaths AND high_risk_events - own_high_risk < 2
GROUP BY ALL
