SELECT DISTINCT drug_id, event_day,
    count(*) OVER recent AS total_events,
    count(*) FILTER (died) OVER recent AS deaths,
    count(*) FILTER (high_risk) OVER recent AS high_risk_events,
    CASE
        WHEN deaths > 0 THEN 'STRONG'
        WHEN high_risk_events >= 2 THEN 'MODERATE'
        WHEN total_events >= 2 THEN 'WEAK'
        ELSE 'MINIMAL'
    END AS signal_strength
FROM assessed_events
WHERE drug_id IS NOT NULL AND event_day IS NOT NULL
WINDOW recent AS (PARTITION BY drug_id ORDER BY event_day RANGE INTERVAL 89 DAYS PRECEDING)
