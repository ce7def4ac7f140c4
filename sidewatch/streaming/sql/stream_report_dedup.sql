SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM adverse_events GROUP BY ALL
