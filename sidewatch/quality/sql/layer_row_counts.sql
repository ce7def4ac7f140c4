SELECT 'adverse_events' AS table_name, count(*) AS row_count FROM adverse_events
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'drugs', count(*) FROM drugs
UNION ALL SELECT 'adverse_events_enriched', count(*) FROM enriched_events
UNION ALL SELECT 'fda_reportable_events', count(*) FROM reportable_filter
