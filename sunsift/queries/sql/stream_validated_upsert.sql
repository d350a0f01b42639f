SELECT * EXCLUDE (action) FROM $upsert_validated
