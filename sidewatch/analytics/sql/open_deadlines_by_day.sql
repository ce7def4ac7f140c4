WITH spans AS (
    SELECT received_day, deadline_day, count(*) AS events
    FROM assessed_events
    WHERE deadline_day IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(received_day), max(received_day), INTERVAL 1 DAY)) AS DATE) AS calendar_day
    FROM spans
)
SELECT calendar_day,
    sum(if(received_day = calendar_day, events, 0))::BIGINT AS arrived_events,
    sum(if(received_day = calendar_day AND deadline_day < calendar_day, events, 0))::BIGINT AS arrived_overdue,
    sum(if(deadline_day >= calendar_day, events, 0))::BIGINT AS open_events,
    sum(if(deadline_day = calendar_day, events, 0))::BIGINT AS due_events
FROM calendar
JOIN spans ON received_day <= calendar_day
GROUP BY ALL
