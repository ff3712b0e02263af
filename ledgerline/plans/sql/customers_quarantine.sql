-- with: latest_customers std_customers classified_customers silver_customers
SELECT *, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS _quarantined_at FROM classified_customers WHERE _quarantine_reason IS NOT NULL
