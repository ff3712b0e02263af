-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
SELECT *, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS _quarantined_at FROM classified_orders WHERE _quarantine_reason IS NOT NULL
