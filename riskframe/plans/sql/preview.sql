-- The three labelled applicants with the smallest keys, every column unchanged.
SELECT * FROM application_train ORDER BY SK_ID_CURR LIMIT 3
