SELECT CAST(grouping(drug_class, risk_tier, month_start) AS INT) AS rolled_up,
    drug_class, risk_tier, strftime(month_start, '%Y-%m') AS year_month,
    count(*) AS event_count,
    count(*) FILTER (died) AS deaths,
    count(*) FILTER (high_risk) AS high_risk_events,
    count(*) FILTER (fda_reportable) AS fda_reportable_count,
    avg(total_score) AS avg_total_score,
    count(DISTINCT patient_id) AS patient_count
FROM assessed_events
GROUP BY CUBE (drug_class, risk_tier, month_start)
HAVING event_count > 0
