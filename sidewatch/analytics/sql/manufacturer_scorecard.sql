SELECT nullif(lower(regexp_replace(manufacturer, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')), '') AS manufacturer,
    count(*) AS event_count,
    count(*) FILTER (died) AS deaths,
    count(*) FILTER (high_risk) AS high_risk_events,
    count(*) FILTER (fda_reportable) AS fda_reportable_count,
    avg(total_score) AS avg_total_score,
    count(DISTINCT drug_id) AS drug_count,
    count(DISTINCT drug_id) FILTER (drug_id IN (SELECT drug_id FROM investigation_list)) AS drugs_under_investigation,
    count(DISTINCT patient_id) AS patient_count
FROM assessed_events
GROUP BY 1
