silver_orders AS (SELECT * EXCLUDE (_quarantine_reason) FROM classified_orders WHERE _quarantine_reason IS NULL)
