WITH cells AS (
    SELECT 'adverse_events' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM adverse_events) ON COLUMNS(*))
    UNION ALL SELECT 'patients', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM patients) ON COLUMNS(*))
    UNION ALL SELECT 'drugs', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM drugs) ON COLUMNS(*))
),
all_columns (table_name, name) AS (
    SELECT folder, field_name FROM bronze_fields UNION ALL SELECT 'adverse_events', 'received_at'
)
SELECT table_name, name AS column_name, row_count, row_count - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x{85}\pZ]*')) AS blank_count,
    count(DISTINCT value) AS distinct_count
FROM all_columns
JOIN layer_row_counts USING (table_name)
LEFT JOIN cells USING (table_name, name)
GROUP BY table_name, name, row_count
