WITH exposures AS (
    SELECT DISTINCT patient_id, event_day, drug_id,
        bool_or(outcome_term IN ('death', 'life-threatening', 'hospitalized'))
            OVER (PARTITION BY patient_id, event_day) AS serious
    FROM parsed_reports
    WHERE patient_id IS NOT NULL AND drug_id IS NOT NULL AND event_day IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY drug_id) AS cases FROM exposures)
SELECT a.drug_id AS drug_a, b.drug_id AS drug_b, count(*) AS shared_cases, count(*) FILTER (a.serious) AS serious_cases,
    a.cases AS cases_a, b.cases AS cases_b,
    count(*) * (SELECT count(DISTINCT (patient_id, event_day)) FROM exposures) / (a.cases * b.cases) AS lift
FROM counted AS a
JOIN counted AS b ON a.patient_id = b.patient_id AND a.event_day = b.event_day AND a.drug_id < b.drug_id
GROUP BY a.drug_id, b.drug_id, a.cases, b.cases
HAVING shared_cases >= 3
