SELECT * FROM changed_drugs
