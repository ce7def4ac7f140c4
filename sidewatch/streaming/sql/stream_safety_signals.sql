SELECT * FROM safety_signals
