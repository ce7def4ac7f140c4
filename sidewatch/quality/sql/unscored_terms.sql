WITH used AS (
    SELECT 'symptom' AS kind, unnest(list_distinct(terms)) AS term FROM parsed_reports
    UNION ALL SELECT 'outcome', outcome_term FROM parsed_reports WHERE outcome_term <> ''
),
unlisted AS (
    SELECT kind, term, count(*) AS report_count FROM used ANTI JOIN clinical_weights USING (kind, term) GROUP BY ALL
),
-- levenshtein() counts bytes, and no listed term has a character beyond ASCII.
near AS (
    SELECT kind, unlisted.term, listed.term AS suggestion,
        CAST(levenshtein(regexp_replace(unlisted.term, '[^\x00-\x7f]', '?', 'g'), listed.term) AS INT) AS edit_distance
    FROM unlisted JOIN clinical_weights AS listed USING (kind)
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY kind, unlisted.term ORDER BY edit_distance, suggestion) = 1
)
SELECT * FROM unlisted LEFT JOIN near USING (kind, term)
