SELECT black_box_warning,
    count(*) AS event_count,
    count(*) FILTER (died) AS deaths,
    count(*) FILTER (high_risk) AS high_risk_events,
    count(*) FILTER (fda_reportable) AS fda_reportable_count,
    avg(total_score) AS avg_total_score,
    count(DISTINCT drug_id) AS drug_count,
    count(*) FILTER (outcome = 'hospitalized') AS hospitalizations,
    100 * deaths / event_count AS death_rate_pct
FROM assessed_events
GROUP BY black_box_warning
