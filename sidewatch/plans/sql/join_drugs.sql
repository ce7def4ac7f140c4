SELECT drug_id, * EXCLUDE (drug_id, received_at, approval_year)
FROM adverse_events LEFT JOIN drug_risk_scores USING (drug_id)
