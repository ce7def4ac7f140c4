SELECT query_name, row_count, CAST(coalesce(total, 0) AS BIGINT) AS figure
FROM (
    SELECT 'risk_tier_summary', count(*), sum(event_count) FROM risk_tier_summary
    UNION ALL SELECT 'most_dangerous_drugs', count(*), sum(deaths) FROM most_dangerous_drugs
    UNION ALL SELECT 'deadline_urgency', count(*), sum(total_score) FROM deadline_urgency
    UNION ALL SELECT 'drug_class_risk', count(*), sum(drug_count) FROM drug_class_risk
    UNION ALL SELECT 'elderly_high_risk', count(*), sum(comorbidity_count) FROM elderly_high_risk
    UNION ALL SELECT 'month_over_month', count(*), sum(prev_month_events) FROM month_over_month
    UNION ALL SELECT 'top_symptoms', count(*), sum(event_count) FROM top_symptoms
    UNION ALL SELECT 'investigation_list', count(*), sum(high_risk_events) FROM investigation_list
    UNION ALL SELECT 'comorbidity_profile', count(*), sum(patient_count) FROM comorbidity_profile
    UNION ALL SELECT 'black_box_outcomes', count(*), sum(hospitalizations) FROM black_box_outcomes
    UNION ALL SELECT 'fda_check', count(*), sum(due_within_3_days) FROM fda_check
) AS answers (query_name, row_count, total)
