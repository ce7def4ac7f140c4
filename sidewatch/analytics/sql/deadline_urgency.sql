SELECT *,
    CASE
        WHEN days_until_deadline IS NULL THEN 'UNKNOWN'
        WHEN days_until_deadline < 0 THEN 'OVERDUE'
        WHEN days_until_deadline <= 3 THEN 'URGENT'
        WHEN days_until_deadline <= 7 THEN 'DUE_SOON'
        ELSE 'ON_TRACK'
    END AS urgency
FROM fda_reportable_events
ORDER BY reporting_deadline NULLS FIRST
