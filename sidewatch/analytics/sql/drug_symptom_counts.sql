-- The reports that hold each drug and term.
SELECT drug_id, symptom, count(*) AS observed
FROM (SELECT drug_id, unnest(list_distinct(terms)) AS symptom FROM parsed_reports WHERE drug_id IS NOT NULL)
GROUP BY ALL
