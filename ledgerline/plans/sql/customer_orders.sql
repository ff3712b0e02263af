-- with: latest_customers latest_orders source_pairs
SELECT * FROM customer_orders
