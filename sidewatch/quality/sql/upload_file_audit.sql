WITH whole_files AS (
    SELECT folder, file_name, min(landed_at) AS landed_at, count(*) AS line_count,
        count(*) FILTER (regexp_full_match(line_text, '[ \t]*')) AS blank_lines,
        list(line_text ORDER BY line_no) AS content
    FROM upload_lines
    GROUP BY ALL
)
SELECT * EXCLUDE (content),
    nullif(first(file_name) OVER (PARTITION BY folder, content ORDER BY landed_at, file_name), file_name) AS copy_of
FROM whole_files
