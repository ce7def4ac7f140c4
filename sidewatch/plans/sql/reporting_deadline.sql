SELECT patient_id, drug_id, event_date, fda_reportable, reporting_deadline FROM assessed_events
