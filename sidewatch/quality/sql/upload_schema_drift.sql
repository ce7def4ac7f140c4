SELECT folder, field_name, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    min(landed_at) AS first_landed_at, bool_or(wanted IS NOT NULL) AS in_schema
FROM uploaded_fields
LEFT JOIN bronze_fields USING (folder, field_name)
GROUP BY ALL
