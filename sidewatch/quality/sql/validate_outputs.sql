WITH silver AS (SELECT count(*) AS row_count FROM enriched_events),
checks (check_name, violations) AS (
    SELECT 'silver_empty', if(row_count = 0, 1, 0) FROM silver
    UNION ALL SELECT 'silver_rows', abs(count(*) - (FROM silver)) FROM adverse_events
    UNION ALL SELECT 'signal_totals', abs(coalesce(sum(total_events), 0) - (FROM silver)) FROM safety_signals
    UNION ALL SELECT 'trend_totals', abs(coalesce(sum(total_events), 0) - (FROM silver)) FROM monthly_trends
    UNION ALL SELECT 'worklist_rows', abs(count(*) - (SELECT count(*) FROM fda_reportable_events))
        FROM enriched_events WHERE fda_reportable
    UNION ALL SELECT 'repeated_patient_ids', count(patient_id)
        FROM (SELECT patient_id FROM patients GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'repeated_drug_ids', count(drug_id)
        FROM (SELECT drug_id FROM drugs GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'unmatched_patients', count(*) FROM adverse_events ANTI JOIN patients USING (patient_id)
    UNION ALL SELECT 'unmatched_drugs', count(*) FROM adverse_events ANTI JOIN drugs USING (drug_id)
    UNION ALL SELECT 'missing_deadlines', count(*) FROM reportable_filter WHERE reporting_deadline IS NULL
    UNION ALL SELECT 'missed_deaths', count(*) FROM assessed_events WHERE outcome_term = 'death' AND NOT died
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
