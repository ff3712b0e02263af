-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
SELECT * FROM silver_orders
