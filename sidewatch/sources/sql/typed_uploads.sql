-- Each non-blank line with its fields, by name, as far as they can be read as each column type.
SELECT folder,
    map_from_entries(list((field_name, value_text)) FILTER (field_name IS NOT NULL)) AS texts,
    map_from_entries(list((field_name, TRY_CAST(value_text AS BIGINT))) FILTER (json_type = 'integer')) AS integers,
    map_from_entries(list((field_name, TRY_CAST(value_text AS DOUBLE))) FILTER (json_type IN ('integer', 'decimal')))
        AS numbers,
    map_from_entries(list((field_name, value_text = 'true')) FILTER (json_type = 'boolean')) AS flags
FROM uploaded_records
LEFT JOIN uploaded_fields USING (folder, file_name, line_no)
GROUP BY folder, file_name, line_no
