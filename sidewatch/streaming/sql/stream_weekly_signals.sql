SELECT drug_id, CAST(date_trunc('week', received_day) AS DATE) AS week_start, count(*) AS total_events,
    count(*) FILTER (died) AS deaths, count(*) FILTER (high_risk) AS high_risk_events,
    max(total_score) AS max_total_score
FROM assessed_events
WHERE drug_id IS NOT NULL
GROUP BY ALL
HAVING deaths > 0 OR high_risk_events >= 2
