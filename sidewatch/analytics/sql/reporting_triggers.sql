SELECT by_severity, by_outcome, total_score >= 20 AS by_score,
    count(*) AS event_count,
    count(*) FILTER (event_day IS NULL) AS without_event_day,
    count(*) FILTER (
        NOT fda_reportable
        AND (severity_term IN ('life-threatening', 'severe') OR outcome_term IN ('death', 'hospitalized'))
    ) AS missed_by_padding
FROM assessed_events
GROUP BY ALL
