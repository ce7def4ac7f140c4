WITH shifts AS (
    SELECT proposal,
        map_from_entries(list((kind || ':' || term, if(term = '', 0, proposed.weight - coalesce(listed.weight, 0)))))
            AS shift
    FROM weight_proposals AS proposed
    LEFT JOIN clinical_weights AS listed USING (kind, term)
    GROUP BY proposal
),
rescored AS (
    SELECT proposal, risk_tier, fda_reportable, total_score,
        coalesce(list_sum(list_transform(terms, lambda symptom: shift['symptom:' || symptom])), 0)::BIGINT
            + coalesce(shift['outcome:' || outcome_term], 0)
            + coalesce(shift['drug_class:' || lower(drug_class)], 0) AS change,
        by_severity OR by_outcome OR total_score + change >= 20 AS now_reportable
    FROM assessed_events
    JOIN shifts ON true
)
SELECT proposal, risk_tier AS old_tier,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][least(greatest(total_score + change, 0) // 10, 3) + 1] AS new_tier,
    count(*) AS event_count,
    sum(change)::BIGINT AS score_change,
    count(*) FILTER (now_reportable AND NOT fda_reportable) AS newly_reportable,
    count(*) FILTER (fda_reportable AND NOT now_reportable) AS no_longer_reportable
FROM rescored
GROUP BY ALL
