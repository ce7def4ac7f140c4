WITH dated AS (SELECT * FROM scored_reports WHERE patient_id IS NOT NULL AND event_day IS NOT NULL),
openings AS (
    SELECT patient_id, event_day AS first_day
    FROM (SELECT DISTINCT patient_id, event_day FROM dated)
    QUALIFY coalesce(event_day - lag(event_day) OVER (PARTITION BY patient_id ORDER BY event_day) > 30, true)
)
SELECT dated.patient_id,
    CAST(row_number() OVER (PARTITION BY dated.patient_id ORDER BY first_day) AS INT) AS episode_no,
    first_day, max(event_day) AS last_day, count(*) AS report_count, count(DISTINCT drug_id) AS drug_count,
    max(severity_score) AS max_severity_score,
    max(severity_score) > max(severity_score) FILTER (event_day = first_day) AS worsened
FROM dated
ASOF JOIN openings ON openings.patient_id = dated.patient_id AND event_day >= first_day
GROUP BY dated.patient_id, first_day
