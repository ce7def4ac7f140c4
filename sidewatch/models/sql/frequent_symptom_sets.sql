WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT list_distinct(terms) AS terms, outcome = 'death' AS died, count(*) OVER () AS total
    FROM parsed_reports
    WHERE len(terms) > 0
),
holders (members, terms, died, total) AS (
    SELECT CAST([] AS VARCHAR[]), * FROM baskets
    UNION ALL
    SELECT list_append(members, term) AS extended, terms, died, total
    FROM (SELECT *, unnest(terms) AS term FROM holders)
    WHERE len(members) = 0 OR term > members[-1]
    QUALIFY count(*) OVER (PARTITION BY extended) >= greatest(5, ceil(total / 1000))
)
SELECT array_to_string(members, ',') AS symptom_set, CAST(len(members) AS INT) AS set_size, count(*) AS report_count,
    count(*) FILTER (died) AS deaths, count(*) / total AS support
FROM holders
WHERE len(members) >= 2
GROUP BY members, total
