-- The initial drug records, which have no change_seq, and all changes, each with its risk score.
SELECT record.*, coalesce(listed.weight, 0) + if(black_box_warning, 3, 0) AS drug_risk_score
FROM (SELECT * FROM drugs UNION ALL BY NAME SELECT DISTINCT * FROM drug_changes) AS record
LEFT JOIN clinical_weights AS listed ON listed.kind = 'drug_class' AND listed.term = lower(record.drug_class)
