-- with: latest_customers
SELECT * FROM latest_customers
