SELECT * FROM safety_signals
WHERE requires_investigation
ORDER BY deaths DESC, high_risk_events DESC, drug_id NULLS LAST, drug_name NULLS LAST, drug_class NULLS LAST
