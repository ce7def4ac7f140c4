WITH masks AS (
    SELECT * FROM drug_symptom_disproportionality
    QUALIFY row_number() OVER (PARTITION BY symptom ORDER BY both_count DESC, drug_id) = 1
),
unmasked AS (
    SELECT pair.drug_id, symptom, pair.both_count, mask.drug_id AS masking_drug_id,
        mask.both_count AS masking_reports, pair.prr AS masked_prr,
        pair.both_count::HUGEINT AS a, pair.drug_only::HUGEINT AS b,
        pair.symptom_only - mask.both_count AS c, pair.neither_count - mask.drug_only AS d
    FROM drug_symptom_disproportionality AS pair
    JOIN masks AS mask USING (symptom)
    WHERE pair.drug_id <> mask.drug_id AND NOT pair.is_signal
)
SELECT * EXCLUDE (a, b, c, d),
    a * (c + d) / nullif((a + b) * c, 0) AS prr,
    (a + b + c + d) * (a * d - b * c) * (a * d - b * c) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM unmasked
WHERE prr >= 2 AND chi_square >= 4
