WITH monthly AS (
    SELECT drug_id, month_start, count(*) AS report_count, count(*) FILTER (outcome = 'death') AS deaths,
        coalesce(sum(count(*)) OVER (
            PARTITION BY drug_id ORDER BY month_start
            RANGE BETWEEN INTERVAL 6 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING
        ), 0) AS earlier
    FROM parsed_reports
    WHERE drug_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY drug_id, month_start
)
SELECT drug_id, strftime(month_start, '%Y-%m') AS year_month, report_count, earlier / 6 AS baseline,
    6 * report_count / nullif(earlier, 0) AS spike_ratio, deaths
FROM monthly
WHERE report_count >= 5 AND 2 * report_count >= earlier
