SELECT strftime(month_start, '%Y-%m') AS year_month,
    count(*) FILTER (received_day < DATE '2024-07-01') AS published_events,
    count(*) FILTER (received_day < DATE '2024-07-01' AND died) AS published_deaths,
    count(*) AS total_events,
    count(*) FILTER (died) AS deaths,
    total_events - published_events AS late_events,
    100 * late_events / total_events AS late_pct
FROM assessed_events
WHERE month_start < DATE '2024-07-01'
GROUP BY month_start
HAVING late_events > 0
