-- Every top-level field of every uploaded JSON object.
WITH fields AS (SELECT *, unnest(json_keys(record)) AS field_name FROM uploaded_records)
SELECT file_name, line_no, folder, landed_at, field_name,
    '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer,
    json_extract_string(record, pointer) AS value_text,
    CASE
        WHEN json_type(record, pointer) = 'VARCHAR' THEN 'string'
        WHEN json_type(record, pointer) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(json_type(record, pointer))
        WHEN regexp_full_match(value_text, '-?\d+') THEN 'integer'
        ELSE 'decimal'
    END AS json_type
FROM fields
