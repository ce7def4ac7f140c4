WITH RECURSIVE links AS (
    SELECT unnest([drug_a, drug_b]) AS drug_id, unnest([drug_b, drug_a]) AS partner
    FROM drug_pair_signals
    WHERE 50 * shared_cases >= greatest(cases_a, cases_b)
),
reachable (drug_id, reached) AS (
    SELECT drug_id, drug_id FROM links
    UNION SELECT reachable.drug_id, partner FROM reachable JOIN links ON links.drug_id = reached
)
SELECT drug_id, min(reached) AS group_id, count(*) AS group_size, link_count
FROM reachable
JOIN (SELECT drug_id, count(*) AS link_count FROM links GROUP BY ALL) USING (drug_id)
GROUP BY ALL
