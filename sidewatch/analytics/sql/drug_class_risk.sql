SELECT drug_class,
    count(*) AS event_count,
    count(*) FILTER (died) AS deaths,
    count(*) FILTER (high_risk) AS high_risk_events,
    count(*) FILTER (fda_reportable) AS fda_reportable_count,
    avg(total_score) AS avg_total_score,
    count(DISTINCT drug_id) AS drug_count,
    max(total_score) AS max_total_score
FROM assessed_events
GROUP BY ALL
ORDER BY avg_total_score DESC, drug_class NULLS LAST
