WITH steps AS (
    SELECT *, CASE WHEN op IS DISTINCT FROM 'D' THEN row(drug_class, manufacturer, black_box_warning) END AS label
    FROM scored_drug_records
    WHERE drug_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY drug_id, change_seq
        ORDER BY drug_risk_score DESC, drug_class NULLS LAST, manufacturer NULLS LAST, black_box_warning NULLS LAST
    ) = 1
),
turns AS (
    SELECT * FROM steps
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY drug_id ORDER BY changed_at NULLS FIRST, change_seq)
)
SELECT drug_id, CAST(count(label) OVER in_order AS INT) AS version,
    drug_class, manufacturer, black_box_warning, drug_risk_score,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY drug_id ORDER BY changed_at NULLS FIRST, change_seq)
QUALIFY op IS DISTINCT FROM 'D'
