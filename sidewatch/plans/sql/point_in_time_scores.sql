WITH known_patients AS (
    SELECT arrival.patient_id, received_at, if(op = 'D', NULL, patient_risk_score) AS patient_risk_score
    FROM (SELECT DISTINCT patient_id, received_at FROM adverse_events) AS arrival
    JOIN scored_patient_records AS record
        ON record.patient_id = arrival.patient_id AND coalesce(changed_at, received_at) <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY arrival.patient_id, received_at
        ORDER BY changed_at DESC NULLS LAST, change_seq DESC, record.patient_risk_score DESC
    ) = 1
),
known_drugs AS (
    SELECT arrival.drug_id, received_at, if(op = 'D', NULL, drug_risk_score) AS drug_risk_score
    FROM (SELECT DISTINCT drug_id, received_at FROM adverse_events) AS arrival
    JOIN scored_drug_records AS record
        ON record.drug_id = arrival.drug_id AND coalesce(changed_at, received_at) <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY arrival.drug_id, received_at
        ORDER BY changed_at DESC NULLS LAST, change_seq DESC, record.drug_risk_score DESC
    ) = 1
)
SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by, received_at,
    patient_risk_score, drug_risk_score,
    severity_score + coalesce(patient_risk_score, 0) + coalesce(drug_risk_score, 0) AS total_score,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][least(total_score // 10, 3) + 1] AS risk_tier,
    coalesce(
        total_score >= 20 OR lower(severity) IN ('life-threatening', 'severe')
            OR lower(outcome) IN ('death', 'hospitalized'),
        false
    ) AS fda_reportable
FROM scored_reports
LEFT JOIN known_patients USING (patient_id, received_at)
LEFT JOIN known_drugs USING (drug_id, received_at)
