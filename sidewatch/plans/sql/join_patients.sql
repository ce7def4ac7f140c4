SELECT * EXCLUDE (received_at, weight_kg) FROM adverse_events LEFT JOIN patient_risk_scores USING (patient_id)
