SELECT drug_id, drug_name, drug_class, total_events, deaths, high_risk_events, signal_strength FROM safety_signals
