-- with: latest_customers std_customers classified_customers silver_customers latest_orders
SELECT order_id, customer_id,
       coalesce(customer_id IN (SELECT customer_id FROM silver_customers), false) AS has_customer
FROM latest_orders
