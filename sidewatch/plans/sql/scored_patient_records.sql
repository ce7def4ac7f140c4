-- The initial patient records, which have no change_seq, and all changes, each with its risk score.
SELECT *,
    CASE WHEN age >= 65 THEN 3 WHEN age >= 50 THEN 1 ELSE 0 END
        + if(has_diabetes, 2, 0) + if(has_hypertension, 1, 0) + if(has_kidney_disease, 3, 0) AS patient_risk_score
FROM (SELECT * FROM patients UNION ALL BY NAME SELECT DISTINCT * FROM patient_changes)
