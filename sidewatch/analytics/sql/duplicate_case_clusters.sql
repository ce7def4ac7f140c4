WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM scored_reports WHERE patient_id IS NOT NULL AND event_day IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS partner
    FROM numbered AS a
    JOIN numbered AS b ON a.patient_id = b.patient_id AND abs(a.event_day - b.event_day) <= 3
    WHERE list_has_any(a.terms, b.terms) OR len(a.terms) + len(b.terms) = 0
),
reachable (id, reached) AS (
    SELECT id, id FROM numbered
    UNION SELECT reachable.id, partner FROM reachable JOIN links ON links.id = reached
)
SELECT patient_id, min(event_day) AS first_day, max(event_day) AS last_day, count(*) AS report_count,
    count(DISTINCT drug_id) AS drug_count,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(terms)))), ','), '') AS symptom_terms,
    max(outcome_score) AS max_outcome_score
FROM numbered
JOIN (SELECT id, min(reached) AS case_id FROM reachable GROUP BY ALL) USING (id)
GROUP BY case_id, patient_id
