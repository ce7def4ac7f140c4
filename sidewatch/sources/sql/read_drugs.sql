SELECT integers['drug_id'] AS drug_id, texts['drug_name'] AS drug_name, texts['drug_class'] AS drug_class,
    texts['manufacturer'] AS manufacturer, integers['approval_year'] AS approval_year,
    flags['black_box_warning'] AS black_box_warning
FROM typed_uploads
WHERE folder = 'drugs'
