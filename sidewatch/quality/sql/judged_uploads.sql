-- Each non-blank line of a bronze folder, with the reason to reject it if there is one.
SELECT file_name, line_no, folder,
    CASE
        WHEN bool_and(record IS NULL) THEN 'MALFORMED'
        WHEN bool_or(json_type <> 'null' AND CASE wanted
            WHEN 'number' THEN json_type NOT IN ('integer', 'decimal')
            WHEN 'integer' THEN json_type <> wanted OR TRY_CAST(value_text AS BIGINT) IS NULL
            ELSE json_type <> wanted
        END) THEN 'WRONG_TYPE'
        WHEN bool_or(field_name IN ('patient_id', 'drug_id') AND value_text IS NULL) THEN 'MISSING_ID'
    END AS reason,
    line_text
FROM uploaded_records
JOIN bronze_fields USING (folder)
LEFT JOIN uploaded_fields USING (folder, file_name, line_no, field_name)
GROUP BY file_name, line_no, folder, line_text
