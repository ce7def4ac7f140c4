WITH records (table_name, record_id, content, score) AS (
    SELECT 'patients', patient_id, to_json(record), patient_risk_score FROM patient_risk_scores AS record
    UNION ALL SELECT 'drugs', drug_id, to_json(record), drug_risk_score FROM drug_risk_scores AS record
),
uses (table_name, record_id, reports) AS (
    SELECT 'patients', patient_id, count(*) FROM adverse_events GROUP BY patient_id
    UNION ALL SELECT 'drugs', drug_id, count(*) FROM adverse_events GROUP BY drug_id
)
SELECT table_name, record_id,
    CASE count(DISTINCT content) WHEN 0 THEN 'MISSING' WHEN 1 THEN 'COPIED' ELSE 'CONFLICTING' END AS problem,
    count(content) AS row_count, count(DISTINCT content) AS distinct_rows,
    coalesce(max(reports), 0) AS report_count, max(score) - min(score) AS score_spread
FROM records
FULL JOIN uses USING (table_name, record_id)
WHERE record_id IS NOT NULL
GROUP BY table_name, record_id
HAVING row_count <> 1
