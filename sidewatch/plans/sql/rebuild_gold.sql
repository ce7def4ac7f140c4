SELECT 'fda_reportable_events' AS table_name, count(*) AS row_count, count(*) AS reportable_events,
    count(*) FILTER (reporting_deadline < '2025-01-07') AS overdue_events
FROM reportable_filter
UNION ALL SELECT 'safety_signals', count(*), coalesce(sum(fda_reportable_count), 0)::BIGINT, NULL FROM safety_signals
UNION ALL SELECT 'monthly_trends', count(*), coalesce(sum(fda_reportable_events), 0)::BIGINT, NULL FROM monthly_trends
