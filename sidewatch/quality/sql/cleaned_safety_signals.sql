WITH distinct_reports AS (
    SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by, outcome_term,
        max(total_score) AS score
    FROM assessed_events
    GROUP BY ALL
),
cleaned AS (
    SELECT drug_id, count(*) AS total_events, count(*) FILTER (outcome_term = 'death') AS deaths,
        count(*) FILTER (score >= 20) AS high_risk_events,
        CASE
            WHEN deaths > 0 THEN 'STRONG'
            WHEN high_risk_events >= 2 THEN 'MODERATE'
            WHEN total_events >= 2 THEN 'WEAK'
            ELSE 'MINIMAL'
        END AS signal_strength
    FROM distinct_reports
    GROUP BY drug_id
),
raw AS (
    SELECT drug_id, sum(total_events)::BIGINT AS raw_events,
        arg_min(signal_strength, list_position(['STRONG', 'MODERATE', 'WEAK', 'MINIMAL'], signal_strength))
            AS raw_strength
    FROM safety_signals
    GROUP BY ALL
)
SELECT cleaned.*, raw_events, raw_strength, signal_strength <> raw_strength AS strength_differs
FROM cleaned JOIN raw ON raw.drug_id IS NOT DISTINCT FROM cleaned.drug_id
