SELECT * FROM judged_uploads WHERE reason IS NOT NULL
