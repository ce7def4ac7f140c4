SELECT drug_id, drug_name, drug_class,
    CAST(row_number() OVER (
        drug ORDER BY total_score DESC, event_day DESC NULLS LAST,
            patient_id NULLS LAST, symptoms NULLS LAST, outcome NULLS LAST
    ) AS INT) AS rank_no,
    total_score, risk_tier, event_day, patient_id, symptoms, outcome
FROM assessed_events
WINDOW drug AS (PARTITION BY drug_id, drug_name, drug_class)
QUALIFY rank_no <= 5 AND (bool_or(died) OVER drug OR count(*) FILTER (high_risk) OVER drug >= 2)
