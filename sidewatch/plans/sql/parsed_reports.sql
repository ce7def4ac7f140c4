-- Each report with its texts cleaned and its dates read.
SELECT *,
    list_filter(
        list_transform(
            string_split(coalesce(symptoms, ''), ','),
            lambda piece: lower(regexp_replace(piece, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
        ),
        lambda term: term <> ''
    ) AS terms,
    lower(regexp_replace(outcome, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS outcome_term,
    lower(regexp_replace(severity, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS severity_term,
    nullif(lower(regexp_replace(reported_by, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')), '') AS reporter,
    TRY_CAST(regexp_extract(left(event_date, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE) AS event_day,
    regexp_replace(event_date, '^\s+|\s+$', '', 'g') AS date_text,
    CAST(date_trunc('month', TRY_CAST(CASE
        WHEN regexp_full_match(date_text, '\d{4}') THEN date_text || '-01-01'
        WHEN regexp_full_match(date_text, '\d{4}-\d\d?') THEN date_text || '-01'
        ELSE regexp_extract(date_text, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1)
    END AS DATE)) AS DATE) AS month_start,
    CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day
FROM adverse_events
