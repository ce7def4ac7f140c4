SELECT patient_id, drug_id, reporting_deadline, days_until_deadline FROM fda_reportable_events
