WITH per_drug AS (
    SELECT drug_id, count(*) AS with_drug, sum(count(*)) OVER () AS n
    FROM adverse_events
    WHERE drug_id IS NOT NULL
    GROUP BY drug_id
),
cells AS (
    SELECT drug_id, symptom, n, observed::HUGEINT AS a, with_drug - a AS b,
        sum(observed) OVER (PARTITION BY symptom) - a AS c, n - a - b - c AS d
    FROM drug_symptom_counts
    JOIN per_drug USING (drug_id)
)
SELECT drug_id, symptom, a::BIGINT AS both_count, b::BIGINT AS drug_only, c::BIGINT AS symptom_only,
    d::BIGINT AS neither_count,
    a * (c + d) / nullif((a + b) * c, 0) AS prr,
    a * d / nullif(b * c, 0) AS ror,
    n * (a * d - b * c) * (a * d - b * c) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
    prr IS NOT NULL AND chi_square IS NOT NULL
        AND a * (c + d) >= 2 * (a + b) * c
        AND n * (a * d - b * c) * (a * d - b * c) >= 4 * (a + b) * (c + d) * (a + c) * (b + d) AS is_signal
FROM cells
WHERE a >= 3
