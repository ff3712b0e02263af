-- with: latest_customers latest_orders source_pairs
SELECT order_id, customer_id, product_name, quantity, amount, order_date, created_at
FROM source_orders ORDER BY order_id LIMIT 100 OFFSET 100
