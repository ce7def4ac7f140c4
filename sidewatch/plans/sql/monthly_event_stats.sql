SELECT strftime(month_start, '%Y-%m') AS year_month,
    count(*) AS total_events,
    count(*) FILTER (died) AS deaths,
    count(*) FILTER (high_risk) AS high_risk_events,
    avg(total_score) AS avg_severity,
    count(*) FILTER (fda_reportable) AS fda_reportable_events
FROM assessed_events
GROUP BY ALL
