SELECT drug_id, drug_name, drug_class,
    min(received_at) AS first_report_at,
    list(received_at ORDER BY received_at)[2] AS weak_at,
    (list(received_at ORDER BY received_at) FILTER (high_risk))[2] AS moderate_at,
    min(received_at) FILTER (died) AS strong_at,
    CAST(CAST(make_timestamp(epoch_us(least(moderate_at, strong_at))) AS DATE) - min(received_day) AS INT)
        AS days_to_investigation
FROM assessed_events
GROUP BY drug_id, drug_name, drug_class
