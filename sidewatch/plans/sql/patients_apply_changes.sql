SELECT * EXCLUDE (change_seq, op, changed_at), change_seq AS last_change_seq
FROM scored_patient_records
WHERE patient_id IS NOT NULL OR change_seq IS NULL
QUALIFY rank() OVER (PARTITION BY patient_id ORDER BY changed_at DESC NULLS LAST, change_seq DESC) = 1
    AND op IS DISTINCT FROM 'D'
