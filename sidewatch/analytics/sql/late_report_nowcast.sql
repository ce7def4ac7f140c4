WITH kept AS (
    SELECT month_start, date_diff('month', month_start, date_trunc('month', received_day)) AS delay,
        date_diff('month', month_start, DATE '2024-12-01') AS age
    FROM parsed_reports
    WHERE received_day < DATE '2025-01-01' AND month_start >= DATE '2022-01-01' AND delay BETWEEN 0 AND 6
),
factors AS (
    SELECT k, count(*) FILTER (delay <= k + 1) / nullif(count(*) FILTER (delay <= k), 0) AS factor
    FROM range(6) AS steps (k)
    JOIN kept ON age > k
    GROUP BY k
)
SELECT strftime(month_start, '%Y-%m') AS year_month, count(*) AS reports_so_far,
    count(*) * coalesce((SELECT product(factor) FROM factors WHERE k >= age), 1) AS expected_reports
FROM kept
GROUP BY month_start, age
