SELECT patient_id, drug_id, event_date, strftime(month_start, '%Y-%m') AS year_month FROM assessed_events
