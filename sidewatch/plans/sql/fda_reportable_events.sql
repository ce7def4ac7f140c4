SELECT *, CAST(CAST(reporting_deadline AS DATE) - DATE '2024-12-31' AS INT) AS days_until_deadline
FROM reportable_filter
ORDER BY reporting_deadline NULLS FIRST
