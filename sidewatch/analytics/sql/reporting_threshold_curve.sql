SELECT threshold,
    count(*) FILTER (by_severity OR by_outcome OR total_score >= threshold) AS reportable_events,
    count(*) FILTER (NOT (by_severity OR by_outcome) AND total_score >= threshold) AS by_score_alone,
    count(*) FILTER (
        outcome_term IN ('death', 'life-threatening', 'hospitalized')
        AND NOT (by_severity OR by_outcome OR total_score >= threshold)
    ) AS serious_missed
FROM (SELECT DISTINCT total_score AS threshold FROM assessed_events)
JOIN assessed_events ON true
GROUP BY ALL
