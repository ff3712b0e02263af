-- with: latest_customers std_customers classified_customers silver_customers
SELECT * FROM silver_customers
