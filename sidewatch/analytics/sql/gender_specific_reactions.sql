WITH sized AS (
    SELECT drug_id, gender_group, list_distinct(terms) AS terms,
        count(*) FILTER (gender_group = 'F') OVER drug AS women_events,
        count(*) FILTER (gender_group = 'M') OVER drug AS men_events
    FROM assessed_events
    WHERE drug_id IS NOT NULL
    WINDOW drug AS (PARTITION BY drug_id)
),
cells AS (
    SELECT drug_id, symptom, women_events, men_events,
        count(*) FILTER (gender_group = 'F') AS a, women_events - a AS b,
        count(*) FILTER (gender_group = 'M') AS c, men_events - c AS d
    FROM (SELECT *, unnest(terms) AS symptom FROM sized)
    GROUP BY drug_id, symptom, women_events, men_events
    HAVING (a >= 3 OR c >= 3) AND women_events > 0 AND men_events > 0 AND b + d > 0
),
tested AS (
    SELECT *, if(least(a, b, c, d) = 0, 0.5, 0)::DOUBLE AS h,
        (a + b + c + d) * pow(greatest(abs(a * d - b * c) - (a + b + c + d) / 2, 0), 2)
            / (women_events::DOUBLE * men_events * (a + c) * (b + d)) AS chi_square,
        floor(least(chi_square, 200) * 64) / 64 AS step
    FROM cells
),
passing AS (
    SELECT step FROM tested
    QUALIFY sqrt(8 / pi()) * exp(-step / 2) / (sqrt(step) + sqrt(step + 8 / pi()))
        <= 0.05 * cume_dist() OVER (ORDER BY step DESC)
)
SELECT drug_id, symptom, a AS women_with, c AS men_with, women_events, men_events,
    (a + h) * (d + h) / ((b + h) * (c + h)) AS odds_ratio,
    odds_ratio / margin AS lower_limit,
    odds_ratio * margin AS upper_limit,
    chi_square
FROM (SELECT *, exp(1.96 * sqrt(1 / (a + h) + 1 / (b + h) + 1 / (c + h) + 1 / (d + h))) AS margin FROM tested)
WHERE step >= (SELECT min(step) FROM passing)
