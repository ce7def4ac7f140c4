WITH warnings AS (
    SELECT drug_id, CAST(make_timestamp(epoch_us(min(changed_at))) AS DATE) AS warning_day
    FROM drug_changes
    WHERE black_box_warning AND op <> 'D'
        AND drug_id IN (SELECT drug_id FROM drugs EXCEPT SELECT drug_id FROM drugs WHERE black_box_warning)
    GROUP BY ALL
)
SELECT drug_id, warning_day,
    count(*) FILTER (event_day - warning_day BETWEEN -180 AND -1) AS reports_before,
    count(*) FILTER (event_day - warning_day BETWEEN 0 AND 179) AS reports_after,
    count(*) FILTER (event_day - warning_day BETWEEN -180 AND -1 AND outcome = 'death') AS deaths_before,
    count(*) FILTER (event_day - warning_day BETWEEN 0 AND 179 AND outcome = 'death') AS deaths_after
FROM warnings
LEFT JOIN parsed_reports USING (drug_id)
GROUP BY ALL
