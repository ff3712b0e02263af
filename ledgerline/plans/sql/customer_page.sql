-- with: latest_customers latest_orders source_pairs
SELECT customer_id, name, email, phone, city, created_at FROM source_customers ORDER BY customer_id LIMIT 100 OFFSET 0
