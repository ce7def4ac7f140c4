WITH per_drug AS (
    SELECT lower(drug_class) AS drug_class, drug_id, count(*) AS event_count, count(*) FILTER (high_risk) AS risky
    FROM assessed_events
    WHERE drug_id IS NOT NULL AND drug_class IS NOT NULL
    GROUP BY 1, 2
),
shares AS (
    SELECT *, risky / event_count AS high_risk_share,
        (sum(risky) OVER peers - risky) / nullif(sum(event_count) OVER peers - event_count, 0) AS peer_share
    FROM per_drug
    WINDOW peers AS (PARTITION BY drug_class)
)
SELECT drug_class,
    CAST(row_number() OVER (PARTITION BY drug_class ORDER BY high_risk_share DESC, event_count DESC, drug_id) AS INT)
        AS rank_no,
    drug_id, event_count, high_risk_share, peer_share
FROM shares
WHERE event_count >= 20
QUALIFY rank_no <= 3
