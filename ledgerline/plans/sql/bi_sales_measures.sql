-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders daily_revenue customer_sales
SELECT (SELECT CAST(sum(revenue) AS DECIMAL(22,2)) FROM daily_revenue) AS total_revenue,
       (SELECT CAST(sum(order_count) AS BIGINT) FROM daily_revenue) AS total_orders,
       (SELECT count(DISTINCT customer_id) FROM customer_sales) AS buying_customers
