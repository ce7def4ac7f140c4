-- The hand-set points per symptom, outcome and drug class.
SELECT kind, unnest(terms) AS term, weight
FROM (VALUES
    ('symptom', 10, ['cardiac arrest', 'death', 'stroke']),
    ('symptom', 9, ['anaphylaxis', 'respiratory failure']),
    ('symptom', 8, ['kidney failure', 'liver failure', 'sepsis']),
    ('symptom', 7, ['breathing difficulty', 'seizure']),
    ('symptom', 6, ['bleeding', 'paralysis']),
    ('symptom', 5, ['chest pain', 'hospitalized']),
    ('symptom', 4, ['edema', 'jaundice']),
    ('symptom', 3, ['bruising']),
    ('symptom', 2, ['rash', 'swelling']),
    ('symptom', 1, ['anxiety', 'dizziness', 'fatigue', 'headache', 'insomnia', 'itching', 'nausea', 'vomiting']),
    ('outcome', 20, ['death']),
    ('outcome', 15, ['life-threatening']),
    ('outcome', 8, ['hospitalized']),
    ('outcome', 6, ['severe']),
    ('outcome', 3, ['moderate']),
    ('outcome', 1, ['mild']),
    ('outcome', 0, ['recovered']),
    ('drug_class', 5, ['chemotherapy']),
    ('drug_class', 4, ['anticoagulant', 'immunosuppressant']),
    ('drug_class', 3, ['antiplatelet']),
    ('drug_class', 2, ['ace_inhibitor', 'corticosteroid', 'ssri']),
    ('drug_class', 1, ['antibiotic', 'antidiabetic'])
) AS listed (kind, weight, terms)
