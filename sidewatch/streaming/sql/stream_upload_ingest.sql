SELECT folder, coalesce(reason, 'ACCEPTED') AS status, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM judged_uploads
GROUP BY ALL
