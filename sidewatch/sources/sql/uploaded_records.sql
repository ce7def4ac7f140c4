-- The non-blank uploaded lines; record is null unless the line is a JSON object.
SELECT *, CASE WHEN json_type(TRY_CAST(line_text AS JSON)) = 'OBJECT' THEN TRY_CAST(line_text AS JSON) END AS record
FROM upload_lines
WHERE NOT regexp_full_match(line_text, '[ \t]*')
