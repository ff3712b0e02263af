-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
SELECT o.order_id, o.customer_id, o.amount, o.order_date, c.name, c.city
FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
