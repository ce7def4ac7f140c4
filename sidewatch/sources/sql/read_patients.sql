SELECT integers['patient_id'] AS patient_id, integers['age'] AS age, texts['gender'] AS gender,
    numbers['weight_kg'] AS weight_kg, flags['has_diabetes'] AS has_diabetes,
    flags['has_hypertension'] AS has_hypertension, flags['has_kidney_disease'] AS has_kidney_disease
FROM typed_uploads
WHERE folder = 'patients'
