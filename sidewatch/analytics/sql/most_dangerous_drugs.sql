SELECT CAST(row_number() OVER (
    ORDER BY deaths DESC, list_position(['STRONG', 'MODERATE', 'WEAK', 'MINIMAL'], signal_strength),
        high_risk_events DESC, drug_id NULLS LAST, drug_name NULLS LAST, drug_class NULLS LAST
) AS INT) AS rank_no, *
FROM safety_signals
QUALIFY rank_no <= 20
