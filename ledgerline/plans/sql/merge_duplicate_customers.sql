-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
, firsts AS (SELECT email, min(customer_id) AS survivor_id FROM silver_customers GROUP BY email)
SELECT c.customer_id, f.survivor_id, count(o.customer_id) AS moved_orders, CAST(coalesce(sum(o.amount), 0) AS DECIMAL(22,2)) AS moved_revenue
FROM silver_customers c JOIN firsts f ON c.email = f.email AND c.customer_id <> f.survivor_id
LEFT JOIN silver_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, f.survivor_id
