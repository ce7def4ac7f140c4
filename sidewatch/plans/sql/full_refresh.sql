SELECT 'bronze/adverse_events' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS reportable_events
FROM adverse_events
UNION ALL SELECT 'bronze/patients', count(*), NULL FROM patients
UNION ALL SELECT 'bronze/drugs', count(*), NULL FROM drugs
UNION ALL SELECT 'silver/adverse_events_enriched', count(*), count(*) FILTER (fda_reportable) FROM enriched_events
UNION ALL SELECT 'gold/safety_signals', count(*), coalesce(sum(fda_reportable_count), 0)::BIGINT FROM safety_signals
UNION ALL SELECT 'gold/fda_reportable_events', count(*), count(*) FROM fda_reportable_events
UNION ALL SELECT 'gold/monthly_trends', count(*), coalesce(sum(fda_reportable_events), 0)::BIGINT FROM monthly_trends
