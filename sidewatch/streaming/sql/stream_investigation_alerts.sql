WITH so_far AS (
    SELECT drug_id, drug_name, drug_class, received_at AS alerted_at,
        count(*) OVER arrived AS total_events,
        count(*) FILTER (died) OVER arrived AS deaths,
        count(*) FILTER (high_risk) OVER arrived AS high_risk_events
    FROM assessed_events
    WINDOW arrived AS (PARTITION BY drug_id, drug_name, drug_class ORDER BY received_at)
)
SELECT *, if(deaths > 0, 'STRONG', 'MODERATE') AS signal_strength
FROM so_far
WHERE deaths > 0 OR high_risk_events >= 2
QUALIFY row_number() OVER (PARTITION BY drug_id, drug_name, drug_class ORDER BY alerted_at) = 1
