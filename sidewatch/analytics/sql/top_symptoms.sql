SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, symptom) AS INT) AS rank_no, symptom, count(*) AS event_count
FROM (SELECT unnest(list_distinct(terms)) AS symptom FROM assessed_events WHERE high_risk)
GROUP BY symptom
QUALIFY rank_no <= 10
