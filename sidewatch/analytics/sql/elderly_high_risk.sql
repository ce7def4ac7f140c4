SELECT *, if(has_diabetes, 1, 0) + if(has_hypertension, 1, 0) + if(has_kidney_disease, 1, 0) AS comorbidity_count
FROM enriched_events
WHERE age >= 65 AND risk_tier IN ('HIGH', 'CRITICAL') AND comorbidity_count > 0
ORDER BY total_score DESC
