WITH judged AS (
    SELECT strftime(sent_day, '%Y-%m') AS year_month, sent_day - deadline_day AS days_late,
        CASE
            WHEN row_number() OVER (PARTITION BY fields ORDER BY submitted_at) > 1 THEN 'REPEATED'
            WHEN received_day IS NULL THEN 'UNMATCHED'
            WHEN NOT fda_reportable THEN 'NOT_REQUIRED'
            WHEN deadline_day IS NULL THEN 'NO_DEADLINE'
            WHEN sent_day <= deadline_day THEN 'ON_TIME'
            WHEN received_day > deadline_day THEN 'ARRIVED_LATE'
            ELSE 'LATE'
        END AS status
    FROM sent_reports LEFT JOIN distinct_reports USING (fields)
)
SELECT year_month, status, count(*) AS submission_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share_pct,
    CAST(quantile_disc(days_late, 0.5) FILTER (status IN ('LATE', 'ARRIVED_LATE')) AS INT) AS median_days_late
FROM judged
GROUP BY year_month, status
