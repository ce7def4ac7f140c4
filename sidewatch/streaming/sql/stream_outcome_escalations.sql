WITH arrivals AS (
    SELECT patient_id, drug_id, received_at, max(outcome_score) AS outcome_score
    FROM scored_reports
    WHERE patient_id IS NOT NULL AND drug_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    max(outcome_score) OVER (
        PARTITION BY patient_id, drug_id ORDER BY make_timestamp(epoch_us(received_at))
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS previous_score
FROM arrivals
QUALIFY outcome_score > previous_score
