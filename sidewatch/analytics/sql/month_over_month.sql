SELECT this.*, previous.total_events AS prev_month_events,
    100 * (this.total_events - previous.total_events) / previous.total_events AS mom_pct_change
FROM monthly_event_stats AS this
LEFT JOIN monthly_event_stats AS previous
    ON previous.year_month = strftime(CAST(this.year_month || '-01' AS DATE) - 1, '%Y-%m')
WHERE this.year_month IS NOT NULL
ORDER BY this.year_month
