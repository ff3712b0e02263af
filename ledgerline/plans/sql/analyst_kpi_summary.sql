-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders daily_revenue
SELECT (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(22,2)) FROM daily_revenue) AS total_revenue,
       (SELECT CAST(coalesce(sum(order_count), 0) AS BIGINT) FROM daily_revenue) AS total_orders,
       (SELECT count(*) FROM silver_customers WHERE city IN ('Chennai', 'Bangalore', 'Hyderabad')) AS total_customers
