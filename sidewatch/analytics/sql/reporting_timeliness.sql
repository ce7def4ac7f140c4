WITH lags AS (
    SELECT reporter, CAST(received_day - event_day AS INT) AS lag FROM assessed_events WHERE deadline_day IS NOT NULL
)
SELECT reporter, count(*) AS event_count, count(*) FILTER (lag > 15) AS late_events,
    100 * late_events / event_count AS late_pct,
    list(lag ORDER BY lag)[(event_count + 1) // 2] AS median_lag_days,
    list(lag ORDER BY lag)[(9 * event_count + 9) // 10] AS p90_lag_days
FROM lags
GROUP BY reporter
