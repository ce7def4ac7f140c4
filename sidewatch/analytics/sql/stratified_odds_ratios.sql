WITH events_by_stratum AS (
    SELECT drug_id, age_band || gender_group AS stratum, terms FROM assessed_events WHERE drug_id IS NOT NULL
),
mentions AS (SELECT drug_id, stratum, unnest(list_distinct(terms)) AS symptom FROM events_by_stratum),
cells AS (
    SELECT drug_id, symptom, n, coalesce(with_both, 0) AS a, coalesce(with_drug, 0) - a AS b,
        coalesce(with_symptom, 0) - a AS c, n - a - b - c AS d
    FROM (SELECT drug_id, symptom FROM mentions GROUP BY ALL HAVING count(*) >= 3)
    JOIN (SELECT stratum, count(*) AS n FROM events_by_stratum GROUP BY ALL) ON true
    LEFT JOIN (SELECT drug_id, stratum, count(*) AS with_drug FROM events_by_stratum GROUP BY ALL)
        USING (drug_id, stratum)
    LEFT JOIN (SELECT symptom, stratum, count(*) AS with_symptom FROM mentions GROUP BY ALL) USING (symptom, stratum)
    LEFT JOIN (SELECT *, count(*) AS with_both FROM mentions GROUP BY ALL) USING (drug_id, symptom, stratum)
)
SELECT drug_id, symptom, sum(a)::BIGINT AS both_count,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_ror,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_ror
FROM cells
GROUP BY ALL
