-- The fields of each bronze folder and the JSON type that they must have.
SELECT folder, unnest(field_names) AS field_name, wanted
FROM (VALUES
    ('adverse_events', 'integer', ['patient_id', 'drug_id']),
    ('adverse_events', 'string', ['event_date', 'symptoms', 'severity', 'outcome', 'reported_by']),
    ('patients', 'integer', ['patient_id', 'age']),
    ('patients', 'string', ['gender']),
    ('patients', 'number', ['weight_kg']),
    ('patients', 'boolean', ['has_diabetes', 'has_hypertension', 'has_kidney_disease']),
    ('drugs', 'integer', ['drug_id', 'approval_year']),
    ('drugs', 'string', ['drug_name', 'drug_class', 'manufacturer']),
    ('drugs', 'boolean', ['black_box_warning'])
) AS listed (folder, wanted, field_names)
