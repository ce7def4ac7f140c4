WITH scores AS (
    SELECT event.patient_id, event.drug_id, event_date, symptoms, severity, outcome, reported_by,
        max(total_score) AS old_score,
        max(severity_score + coalesce(patient.patient_risk_score, 0) + coalesce(drug.drug_risk_score, 0)) AS new_score,
        bool_or(fda_reportable) AS was_reportable
    FROM assessed_events AS event
    LEFT JOIN patients_apply_changes AS patient ON patient.patient_id = event.patient_id
    LEFT JOIN changed_drugs AS drug ON drug.drug_id = event.drug_id
    GROUP BY ALL
)
SELECT * EXCLUDE (was_reportable),
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][least(old_score // 10, 3) + 1] AS old_tier,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][least(new_score // 10, 3) + 1] AS new_tier,
    new_score >= 20 AND NOT was_reportable AS newly_reportable
FROM scores
WHERE old_tier <> new_tier
