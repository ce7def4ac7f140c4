WITH earlier AS (
    SELECT row(drug_id, drug_name, drug_class) AS drug, count(*) AS old_events,
        count(*) FILTER (died) AS old_deaths, count(*) FILTER (high_risk) AS old_high_risk,
        CASE
            WHEN old_deaths > 0 THEN 'STRONG'
            WHEN old_high_risk >= 2 THEN 'MODERATE'
            WHEN old_events >= 2 THEN 'WEAK'
            ELSE 'MINIMAL'
        END AS old_strength
    FROM assessed_events
    WHERE received_day < DATE '2024-07-01'
    GROUP BY drug
)
SELECT drug_id, drug_name, drug_class, old_strength, signal_strength AS new_strength,
    total_events - coalesce(old_events, 0) AS added_events,
    deaths - coalesce(old_deaths, 0) AS added_deaths,
    high_risk_events - coalesce(old_high_risk, 0) AS added_high_risk_events,
    requires_investigation AND coalesce(old_strength NOT IN ('STRONG', 'MODERATE'), true) AS newly_under_investigation
FROM safety_signals
LEFT JOIN earlier ON drug IS NOT DISTINCT FROM row(drug_id, drug_name, drug_class)
WHERE old_strength IS DISTINCT FROM new_strength
