SELECT drug_id, symptom, observed AS approx_mentions, CAST(sum(observed) OVER () AS BIGINT) AS total_mentions
FROM drug_symptom_counts
QUALIFY 1000 * approx_mentions >= total_mentions
