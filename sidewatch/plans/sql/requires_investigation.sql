SELECT drug_id, drug_name, drug_class, deaths, high_risk_events, requires_investigation FROM safety_signals
