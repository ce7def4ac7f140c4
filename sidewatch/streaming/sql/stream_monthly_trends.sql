SELECT * FROM monthly_trends
