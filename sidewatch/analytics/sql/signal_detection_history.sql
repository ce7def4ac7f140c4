WITH arrivals AS (
    SELECT drug_id, CAST(date_trunc('month', received_day) AS DATE) AS month, list_distinct(terms) AS terms
    FROM parsed_reports
    WHERE drug_id IS NOT NULL
),
known AS (
    SELECT drug_id, terms, arrivals.month AS arrived, screened AS month
    FROM arrivals JOIN (SELECT DISTINCT month AS screened FROM arrivals) ON arrivals.month <= screened
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY month) AS n, count(*) OVER (PARTITION BY month, drug_id) AS with_drug
    FROM known
),
cells AS (
    SELECT drug_id, symptom, month, n, min(arrived) AS first_month, CAST(count(*) AS HUGEINT) AS a,
        with_drug - a AS b, sum(count(*)) OVER (PARTITION BY month, symptom) - a AS c, n - a - b - c AS d
    FROM (SELECT *, unnest(terms) AS symptom FROM sized)
    GROUP BY drug_id, symptom, month, n, with_drug
),
screenings AS (
    SELECT *,
        a >= 3 AND c > 0 AND b + d > 0 AND a * (c + d) >= 2 * (a + b) * c
            AND n * (a * d - b * c) * (a * d - b * c) >= 4 * (a + b) * (c + d) * (a + c) * (b + d) AS alarm
    FROM cells
)
SELECT drug_id, symptom, strftime(min(month) FILTER (alarm), '%Y-%m') AS first_signal_month,
    CAST(date_diff('month', min(first_month), min(month) FILTER (alarm)) AS INT) AS months_to_signal,
    CAST(min(a) FILTER (alarm) AS BIGINT) AS reports_at_signal,
    CAST(max(a) AS BIGINT) AS report_count,
    arg_max(alarm, month) AS still_signal
FROM screenings
GROUP BY drug_id, symptom
HAVING bool_or(alarm)
