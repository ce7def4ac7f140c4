-- Each parsed report with the points for its symptoms and its outcome.
WITH symptom_points AS (SELECT map(list(term), list(weight)) AS points FROM clinical_weights WHERE kind = 'symptom')
SELECT report.*,
    CAST(coalesce(list_sum(list_transform(terms, lambda symptom: points[symptom])), 0) AS INT) AS symptom_score,
    coalesce(listed.weight, 0) AS outcome_score,
    symptom_score + outcome_score AS severity_score
FROM parsed_reports AS report
LEFT JOIN clinical_weights AS listed ON listed.kind = 'outcome' AND listed.term = report.outcome_term
JOIN symptom_points ON true
