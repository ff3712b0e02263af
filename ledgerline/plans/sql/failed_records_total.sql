-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
SELECT (SELECT count(*) FROM classified_customers WHERE _quarantine_reason IS NOT NULL)
     + (SELECT count(*) FROM classified_orders WHERE _quarantine_reason IS NOT NULL) AS failed_records
