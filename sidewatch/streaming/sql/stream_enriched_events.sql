SELECT * FROM received_events
