WITH treated AS (
    SELECT drug_id, sum(patients_treated) AS patients, list(CAST(date_trunc('month', month) AS DATE)) AS months
    FROM prescriptions
    WHERE drug_id IS NOT NULL AND month IS NOT NULL AND patients_treated >= 1
    GROUP BY drug_id
),
reported AS (SELECT * FROM report_copies JOIN distinct_reports USING (fields) WHERE drug_id IS NOT NULL)
SELECT drug_id, CAST(coalesce(max(patients), 0) AS BIGINT) AS patient_months,
    count(*) FILTER (covered) AS report_count,
    count(fields) - report_count AS uncovered_reports,
    count(*) FILTER (covered AND outcome = 'death') AS deaths,
    count(*) FILTER (covered AND total_score >= 20) AS high_risk_reports,
    1000 * report_count / nullif(patient_months, 0) AS reports_per_1000,
    1000 * deaths / nullif(patient_months, 0) AS deaths_per_1000,
    1000 * high_risk_reports / nullif(patient_months, 0) AS high_risk_per_1000
FROM (SELECT *, list_contains(months, month_start) AS covered FROM reported FULL JOIN treated USING (drug_id))
GROUP BY drug_id
