-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
SELECT 'customers_quarantine' AS source,
       (SELECT count(*) FROM classified_customers WHERE _quarantine_reason IS NOT NULL) AS failed_records
UNION ALL
SELECT 'orders_quarantine', (SELECT count(*) FROM classified_orders WHERE _quarantine_reason IS NOT NULL)
