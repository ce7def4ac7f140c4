SELECT drug_id, count(*) AS event_count,
    list(total_score ORDER BY total_score)[(50 * event_count + 99) // 100] AS p50_score,
    list(total_score ORDER BY total_score)[(90 * event_count + 99) // 100] AS p90_score,
    list(total_score ORDER BY total_score)[(99 * event_count + 99) // 100] AS p99_score
FROM assessed_events
GROUP BY drug_id
